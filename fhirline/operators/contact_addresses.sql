WITH c AS (SELECT id, contact[i] AS ct, i - 1 AS contact_index FROM organization,
           unnest(range(1, coalesce(len(contact), 0) + 1)) AS t(i))
SELECT id, CAST(contact_index AS INTEGER) AS contact_index, ct.address.use AS use, ct.address.type AS type,
       CASE WHEN ct.address.line IS NULL THEN NULL
            ELSE coalesce(list_aggr(list_filter(ct.address.line, lambda x: x IS NOT NULL), 'string_agg', ', '), '') END AS lines,
       ct.address.city AS city, ct.address.state AS state, ct.address.postalCode AS postal_code, ct.address.country AS country
FROM c WHERE ct IS NOT NULL AND ct.address IS NOT NULL
