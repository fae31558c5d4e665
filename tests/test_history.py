"""Organization histories on small made-up submissions."""

import datetime as dt
import json

from fhirline.operators.history import organization_history
from tests.builders import org, staged


def test_versions_follow_changes_of_parent_columns(spark):
    def file(day, tail=""):
        return f"ING_administration_organization_202401{day:02d}000000{tail}.JSON"

    twin = "-" + "0" * 16
    rows = [
        (file(1), 0, org("a", "A")),
        (file(2), 0, org("a", "ignored")), (file(2), 1, org("a", "A", qualification=[{}])),  # the later resource counts
        (file(3), 0, org("a", "B")), (file(3), 0, org("a", "B")),  # a repeated row
        (file(3, twin), 0, org("a", "B", alias=[])),  # an empty list is not a missing one
        (file(4), 0, org("a", "A")),  # an old version returns as a new one
        (file(32), 0, org("a", "no real day")), ("other.JSON", 0, org("a", "no time")),
        (file(2), 2, org("b", None)), (file(1), 1, {"name": "no id"}),
    ]
    got = organization_history(staged(spark, [(f, p, json.dumps(d)) for f, p, d in rows])).collect()
    day = [None] + [dt.datetime(2024, 1, d) for d in range(1, 5)]
    # '-' sorts before '.', so the twin of the third day comes first.
    assert sorted(map(tuple, got)) == [
        ("a", 1, day[1], day[3], file(1), 2, "A", None),
        ("a", 2, day[3], day[3], file(3, twin), 1, "B", None),
        ("a", 3, day[3], day[4], file(3), 1, "B", None),
        ("a", 4, day[4], None, file(4), 1, "A", None),
        ("b", 1, day[2], None, file(2), 1, None, None),
    ]
