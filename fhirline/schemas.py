"""Schemas and fixed vocabularies of the FHIR Organization ingestion flow.

The resource schema is fixed in code and handed to every reader: nothing is
inferred, unknown JSON fields are dropped and absent ones become null.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PERIOD = _struct(("start", S), ("end", S))
CODING = _struct(("system", S), ("version", S), ("code", S), ("display", S), ("userSelected", B))
CONCEPT = _struct(("coding", T.ArrayType(CODING)), ("text", S))
IDENTIFIER = _struct(("use", S), ("type", CONCEPT), ("system", S), ("value", S), ("period", PERIOD))
HUMAN_NAME = _struct(
    ("use", S), ("text", S), ("family", S), ("given", T.ArrayType(S)),
    ("prefix", T.ArrayType(S)), ("suffix", T.ArrayType(S)), ("period", PERIOD),
)
# rank is read as text: FHIR sends one integer, older senders a list; a number fits a string.
TELECOM = _struct(("system", S), ("value", S), ("use", S), ("rank", S), ("period", PERIOD))
ADDRESS = _struct(
    ("use", S), ("type", S), ("text", S), ("line", T.ArrayType(S)), ("city", S),
    ("district", S), ("state", S), ("postalCode", S), ("country", S), ("period", PERIOD),
)
CONTACT = _struct(
    ("purpose", CONCEPT), ("name", T.ArrayType(HUMAN_NAME)), ("telecom", T.ArrayType(TELECOM)),
    ("address", ADDRESS), ("period", PERIOD),
)
QUALIFICATION = _struct(("identifier", T.ArrayType(IDENTIFIER)), ("code", CONCEPT), ("period", PERIOD))

# One Organization resource as submitted.
ORGANIZATION_RESOURCE = _struct(
    ("resourceType", S), ("id", S), ("identifier", T.ArrayType(IDENTIFIER)), ("active", B),
    ("type", T.ArrayType(CONCEPT)), ("name", S), ("alias", T.ArrayType(S)), ("description", S),
    ("contact", T.ArrayType(CONTACT)), ("qualification", T.ArrayType(QUALIFICATION)),
)
RESOURCE_FIELDS = [f.name for f in ORGANIZATION_RESOURCE.fields]

# Column that receives the raw text of a resource the fixed schema cannot hold.
CORRUPT_COLUMN = "_corrupt_record"
ORGANIZATION_RESOURCE_CHECKED = T.StructType(
    ORGANIZATION_RESOURCE.fields + [T.StructField(CORRUPT_COLUMN, S, True)]
)

# The nine parent columns of the stored organization table, in table order.
PARENT_COLUMNS = [
    "id", "resourceType", "identifier", "active", "type", "name", "alias", "description", "contact",
]
# Parent columns compared when a load would change a stored row (id is the key).
PARENT_VALUE_COLUMNS = PARENT_COLUMNS[1:]

QUALIFICATION_PERIOD_DATES = _struct(("start", T.DateType()), ("end", T.DateType()))

# Ledger statuses: each stage ends in success or failure.
STAGES = ["UPLOAD", "VALIDATION", "INGESTION", "LOAD"]
STATUSES = [f"{stage}_{outcome}" for stage in STAGES for outcome in ("SUCCESS", "FAILED")]

# Status a file must hold to be offered to the named stage.
READY_STATUS = {
    "validation": "UPLOAD_SUCCESS",
    "ingestion": "VALIDATION_SUCCESS",
    "load": "INGESTION_SUCCESS",
}
NEXT_STAGE = {status: action for action, status in READY_STATUS.items()}

LEDGER_SCHEMA = _struct(
    ("file_name", S), ("original_file_name", S), ("status", S), ("description", S),
    ("created", T.TimestampNTZType()), ("updated", T.TimestampNTZType()),
)
LEDGER_VALUE_COLUMNS = ["original_file_name", "status", "description"]

# Verdict texts of the validation stage, in rule priority order.
MSG_ORG1 = "org-1: The organization SHALL at least have a name or an identifier, and possibly more than one"
MSG_TELECOM = "The telecom of an organization can never be of use <home>"
MSG_ADDRESS = "The address of an organization can never be of use <home>"
MSG_VALID = "Validated successfully"
MSG_MALFORMED = "Malformed JSON"
MSG_EMPTY = "No resources found"
MSG_UPLOADED = "Uploaded successfully"
MSG_INGESTED = "Ingested successfully"
MSG_LOADED = "Loaded successfully"

# File formats an upload may declare.
UPLOAD_FORMATS = ["JSON", "XML"]
# The one route with a resource handler: format, process, subprocess.
HANDLED_ROUTES = [("JSON", "administration", "organization")]

# Canonical landed file name: prefix_process_subprocess_yyyyMMddHHmmss[-hash].format.
# The prefix and process hold no '_', so underscored subprocesses stay whole.
FILE_NAME_PATTERN = r"^([^_]+)_([^_]+)_(.+)_(\d{14})(?:-([0-9a-f]{16}))?\.([^.]+)\z"
DEFAULT_PREFIX = "ING"

# Most characters a limited text column of the target tables accepts.
TEXT_LIMIT = 500
