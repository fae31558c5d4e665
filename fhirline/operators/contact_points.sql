WITH c AS (SELECT id, contact[i] AS ct, i - 1 AS contact_index FROM organization,
           unnest(range(1, coalesce(len(contact), 0) + 1)) AS t(i)),
t AS (SELECT id, contact_index, ct.telecom[k] AS tc, k - 1 AS telecom_index FROM c,
      unnest(range(1, coalesce(len(ct.telecom), 0) + 1)) AS u(k) WHERE ct IS NOT NULL)
SELECT id, CAST(contact_index AS INTEGER) AS contact_index, CAST(telecom_index AS INTEGER) AS telecom_index,
       tc.system AS system, tc.value AS value, tc.use AS use, tc.rank AS rank
FROM t WHERE tc IS NOT NULL
