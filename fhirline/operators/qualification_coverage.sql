-- A day begins a span if the organization held the kind on it, but not the day before.
WITH rows AS (
    SELECT organization_id, coalesce(period."start", DATE '0001-01-01') AS s, coalesce(period."end", DATE '9999-12-30') AS e,
           list_distinct(list_transform(list_filter(code.coding, lambda c: c.code IS NOT NULL), lambda c: {'system': c.system, 'code': c.code})) AS kinds
    FROM organization_qualification
    WHERE organization_id IS NOT NULL AND (period."start" IS NOT NULL OR period."end" IS NOT NULL)
      AND (period."start" <= period."end" OR period."start" IS NULL OR period."end" IS NULL)
), held AS (
    SELECT row_number() OVER () AS n, organization_id, s, e, k.system AS system, k.code AS code
    FROM (SELECT organization_id, s, e, unnest(CASE WHEN len(kinds) > 0 THEN kinds ELSE [{'system': NULL, 'code': NULL}] END) AS k FROM rows)
), starts AS (
    SELECT DISTINCT organization_id, system, code, s FROM held h
    WHERE NOT EXISTS (FROM held o WHERE o.organization_id = h.organization_id AND o.system IS NOT DISTINCT FROM h.system
                      AND o.code IS NOT DISTINCT FROM h.code AND o.s < h.s AND o.e + INTERVAL 1 DAY >= h.s)
), spans AS (
    SELECT *, lead(s) OVER (PARTITION BY organization_id, system, code ORDER BY s) AS next_s FROM starts
), filled AS (
    SELECT p.organization_id, p.system, p.code, p.s, max(h.e) AS e, count(*) AS qualifications
    FROM spans p JOIN held h ON p.organization_id = h.organization_id AND p.system IS NOT DISTINCT FROM h.system
        AND p.code IS NOT DISTINCT FROM h.code AND h.s >= p.s AND (p.next_s IS NULL OR h.s < p.next_s)
    GROUP BY ALL
)
SELECT organization_id, system, code, nullif(s, DATE '0001-01-01') AS start_date, nullif(e, DATE '9999-12-30') AS end_date, qualifications,
       CAST(s - lag(e) OVER (PARTITION BY organization_id, system, code ORDER BY s) - 1 AS INTEGER) AS gap_days
FROM filled
