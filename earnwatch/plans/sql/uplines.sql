-- Every recruit with every other earner above them, and the steps between the two.
WITH RECURSIVE links AS $sponsors,
walk AS (
    SELECT recruit, sponsor AS above, [recruit, sponsor] AS visited FROM links
    UNION ALL
    SELECT walk.recruit, links.sponsor, list_append(visited, links.sponsor)
    FROM walk JOIN links ON links.recruit = walk.above
    WHERE NOT list_contains(visited, links.sponsor)
)
SELECT recruit, above, len(visited) - 1 AS steps FROM walk
