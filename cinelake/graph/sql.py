"""DuckDB SQL reference queries that compute exact results for the graph algorithms."""

from cinelake.plans.basics.sql import CREDIT_COUNTS
from cinelake.plans.reports.sql import COSTAR_PAIR_COUNTS

_GRAPH = f"""
actors AS MATERIALIZED ({CREDIT_COUNTS}),
links AS MATERIALIZED (SELECT nconst, costar, n_titles FROM ({COSTAR_PAIR_COUNTS})),
degrees AS MATERIALIZED (
    SELECT nconst, count(*) AS n_links, sum(n_titles) AS strength FROM links GROUP BY nconst)
"""

COMPONENTS = f"""
WITH RECURSIVE {_GRAPH},
labels(nconst, component) USING KEY (nconst) AS (
    SELECT nconst, nconst FROM actors
    UNION ALL
    SELECT costar, min(changed.component)
    FROM labels changed JOIN links USING (nconst)
    JOIN recurring.labels held ON held.nconst = costar
    WHERE changed.component < held.component GROUP BY costar)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM labels
"""

SEPARATION = f"""
WITH RECURSIVE {_GRAPH},
reached(nconst, hops, via) USING KEY (nconst) AS (
    (SELECT nconst, 0, NULL::VARCHAR FROM actors ORDER BY n_credits DESC, nconst LIMIT 1)
    UNION ALL
    SELECT costar, min(hops) + 1, min(nconst) FROM reached JOIN links USING (nconst)
    WHERE costar NOT IN (SELECT nconst FROM recurring.reached) GROUP BY costar)
SELECT nconst, hops, via FROM actors LEFT JOIN reached USING (nconst)
"""

_PAGERANK_STEPS = ",".join(f"""
    scores_{step + 1} AS (
        SELECT costar AS nconst,
               0.15 / (SELECT count(*) FROM degrees) + 0.85 * sum(score * n_titles / strength)
                   AS score
        FROM scores_{step} JOIN degrees USING (nconst) JOIN links USING (nconst) GROUP BY costar)
    """ for step in range(10))

PAGERANK = f"""
WITH {_GRAPH},
scores_0 AS (SELECT nconst, 1 / count(*) OVER () AS score FROM degrees),
{_PAGERANK_STEPS}
SELECT nconst, n_links, score FROM scores_10 JOIN degrees USING (nconst)
"""

CORE = f"""
WITH RECURSIVE {_GRAPH},
peeled(nconst, n_core_links) USING KEY (nconst) AS (
    SELECT nconst, n_links FROM degrees
    UNION ALL
    SELECT costar, min(held.n_core_links) - count(*)
    FROM peeled changed JOIN links USING (nconst)
    JOIN recurring.peeled held ON held.nconst = costar
    WHERE changed.n_core_links < 10 AND held.n_core_links >= 10 GROUP BY costar)
SELECT nconst, n_core_links, n_links FROM peeled JOIN degrees USING (nconst)
WHERE n_core_links >= 10
"""

TRIANGLES = f"""
WITH {_GRAPH},
corners AS (
    SELECT unnest([x.nconst, y.nconst, y.costar]) AS nconst
    FROM links x JOIN links y ON y.nconst = x.costar
    JOIN links z ON z.nconst = x.nconst AND z.costar = y.costar
    WHERE x.nconst < x.costar AND y.nconst < y.costar)
SELECT *, CASE WHEN n_links < 2 THEN 0 ELSE 2 * n_triangles / (n_links * (n_links - 1)) END
          AS clustering
FROM (SELECT nconst, coalesce(n_links, 0) AS n_links, coalesce(n, 0) AS n_triangles
      FROM actors LEFT JOIN degrees USING (nconst)
      LEFT JOIN (SELECT nconst, count(*) AS n FROM corners GROUP BY nconst) USING (nconst))
"""
