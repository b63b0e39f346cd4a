"""DuckDB SQL equivalents of the embedding queries."""

SILHOUETTE_SCORES = """
WITH points AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64 AND len([x for x in embedding if isfinite(x)]) = 64
), means AS (
    SELECT p.vec_id, p.label, q.label AS other, avg(list_distance(p.v, q.v)) AS distance
    FROM points p JOIN points q ON p.vec_id <> q.vec_id GROUP BY ALL
), scores AS (
    SELECT vec_id, label, min(distance) FILTER (other = label) AS a, min(distance) FILTER (other <> label) AS b,
        coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS silhouette
    FROM means GROUP BY vec_id, label
)
SELECT *, avg(silhouette) OVER (PARTITION BY label) AS cluster_mean, avg(silhouette) OVER () AS overall_mean
FROM scores WHERE b IS NOT NULL
"""

EMBEDDING_DBSCAN = """
WITH RECURSIVE points AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len([x for x in embedding if isfinite(x)]) = 64
), near AS MATERIALIZED (
    SELECT radius, min_points, p.vec_id, q.vec_id AS other
    FROM points p, points q, unnest([0.5, 1.05, 1.15]::DOUBLE[]) r(radius), unnest([1, 2, 3, 5]) m(min_points)
    WHERE list_distance(p.v, q.v) <= radius + 1e-9
), crowds AS MATERIALIZED (
    SELECT radius, min_points, vec_id, count(*) >= min_points AS is_core FROM near GROUP BY radius, min_points, vec_id
), reach(radius, min_points, vec_id, origin) AS (
    SELECT radius, min_points, vec_id, vec_id FROM crowds WHERE is_core
    UNION
    SELECT radius, min_points, other, origin
    FROM reach JOIN crowds USING (radius, min_points, vec_id) JOIN near USING (radius, min_points, vec_id)
    WHERE is_core AND origin <= vec_id
)
SELECT radius, min_points, vec_id, if(is_core, 'core', if(count(origin) > 0, 'border', 'noise')) AS kind,
    coalesce(min(origin), -1) AS cluster_id
FROM crowds LEFT JOIN reach USING (radius, min_points, vec_id) GROUP BY radius, min_points, vec_id, is_core
"""
