-- Each flow's module and lesson by the first matching title rules.
-- needs: latest_packages
WITH titles AS (
    SELECT id AS package_id,
        coalesce(if(json_valid(attributes), attributes, '{}')->>'$.title', '') AS package_title
    FROM latest_packages
    WHERE id IS NOT NULL
), starts AS (
    SELECT *, unnest(range(1, length(package_title) + 2)) AS i FROM titles
), hits AS (
    SELECT DISTINCT package_id, r.*
    FROM starts, title_rules r
    WHERE substr(package_title, i) ILIKE title_pattern || '%'
        AND NOT (match_mode = 'word_start' AND i > 1
            AND regexp_matches(substr(package_title, i - 1, 1), '[A-Za-z0-9_]'))
), modules AS (
    SELECT *,
        (SELECT module_name FROM hits h WHERE h.package_id = t.package_id AND rule_kind = 'module'
            ORDER BY rule_order LIMIT 1) AS module_name
    FROM titles t
)
SELECT *,
    (SELECT mini_module FROM hits h
        WHERE h.package_id = m.package_id AND rule_kind = 'lesson' AND h.module_name = m.module_name
        ORDER BY rule_order LIMIT 1) AS mini_module,
    package_id IN (SELECT package_id FROM hits WHERE rule_kind = 'deny') AS is_denied
FROM modules m
