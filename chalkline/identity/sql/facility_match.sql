-- The known facility of its county that is nearest to each typed one, within two edits.
-- needs: dim_learner, mentee_roles
WITH typed AS (
    SELECT county, facility, count(*) AS learners,
        regexp_replace(lower(facility), '[^\pL\p{Nd}]', '', 'g') AS a
    FROM dim_learner
    WHERE county IS NOT NULL
    GROUP BY county, facility
    HAVING a <> ''
), known AS (
    SELECT DISTINCT upper(trim(county, ' ')) AS county, facility AS matched_facility,
        regexp_replace(lower(facility), '[^\pL\p{Nd}]', '', 'g') AS b
    FROM mentee_roles
    WHERE b <> ''
), pairs AS (
    -- levenshtein counts bytes, so each pair's wider characters are swapped for unused narrow ones.
    SELECT county, facility, matched_facility,
        levenshtein(translate(a, wide, narrow), translate(b, wide, narrow))::INT AS distance
    FROM (
        SELECT *, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS narrow,
            coalesce(array_to_string(list_distinct(regexp_extract_all(a || b, '[^ -~]')), ''), '')
                AS wide
        FROM typed JOIN known USING (county))
), nearest AS (
    SELECT * FROM pairs
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY county, facility ORDER BY distance, matched_facility) = 1
)
SELECT county, facility, learners, matched_facility, distance
FROM typed
LEFT JOIN nearest USING (county, facility)
