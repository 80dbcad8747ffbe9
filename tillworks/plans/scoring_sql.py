"""DuckDB SQL for the default model's cluster assignments, segments and evaluation metrics."""

from tillworks.plans.customers_sql import CUSTOMER_RFM
from tillworks.plans.shared_sql import WITH_ORDERS

_FEATURE_VECTOR = "[(recency - 350) / 240, (ln(1 + least(frequency, 4)) - 0.75) / 0.2, ln(1 + monetary) - 5]"
_CENTRES = "[[-0.8, -0.3, -0.5], [0.9, -0.3, -0.6], [0, 3, 1], [0.2, 0, 1.1]]"
_CANDIDATE_CENTRES = "[[-1, 0, 0], [0.3, -0.3, -1], [1.2, 0, 0.5], [0, 2, 2]]"


def _nearest_centre(centres: str) -> str:
    distances = f"[list_distance(point, centre) FOR centre IN {centres}::DOUBLE[][]]"
    return f"(list_position({distances}, list_min({distances})) - 1)::INT"


def _cluster_assignment_query(rfm_query: str) -> str:
    features_query = (
        f"SELECT *, {_FEATURE_VECTOR} AS point FROM ({rfm_query}) WHERE monetary > 0"
    )
    return f"SELECT *, {_nearest_centre(_CENTRES)} AS cluster FROM ({features_query})"


# Shared CTEs ending in ``scored``: one row per customer with their feature vector, cluster and segment.
WITH_SCORED = f"""
WITH clustered AS ({_cluster_assignment_query(CUSTOMER_RFM)}),
loyal AS (
    SELECT cluster FROM clustered GROUP BY cluster ORDER BY avg(frequency) DESC, cluster LIMIT 1
), valuable AS (
    SELECT cluster FROM clustered WHERE cluster NOT IN (FROM loyal)
    GROUP BY cluster ORDER BY avg(monetary) DESC, cluster LIMIT 1
), lapsed AS (
    SELECT cluster FROM clustered WHERE cluster NOT IN (FROM loyal UNION FROM valuable)
    GROUP BY cluster ORDER BY avg(recency) DESC, cluster LIMIT 1
), scored AS (
    SELECT *, CASE cluster WHEN (FROM loyal) THEN 'Loyal High Value' WHEN (FROM valuable) THEN 'High Value'
                           WHEN (FROM lapsed) THEN 'At Risk' ELSE 'Recent Low Value' END AS segment
    FROM clustered
)"""

SCORED_CUSTOMERS = f"{WITH_SCORED} SELECT * EXCLUDE (point) FROM scored"

_CENTROID = "[avg(point[1]), avg(point[2]), avg(point[3])]"

CLUSTER_QUALITY_SCORES = f"""{WITH_SCORED}, clusters AS (
    SELECT cluster, centroid, count(*) AS size, sum(list_distance(point, centroid) ^ 2) AS squares,
           avg(list_distance(point, centroid)) AS spread
    FROM scored JOIN (SELECT cluster, {_CENTROID} AS centroid FROM scored GROUP BY cluster) USING (cluster)
    GROUP BY ALL
), compared AS (
    SELECT *, size * list_distance(centroid, (SELECT {_CENTROID} FROM scored)) ^ 2 AS separation,
           (SELECT coalesce(max((a.spread + b.spread) / nullif(list_distance(a.centroid, b.centroid), 0)), 0)
            FROM clusters b) AS overlap
    FROM clusters a
)
SELECT sum(size)::BIGINT AS customers, count(*)::INT AS clusters, sum(squares) AS inertia,
       if(inertia = 0, 1, (sum(separation) / (count(*) - 1)) / (inertia / (sum(size) - count(*))))
           AS calinski_harabasz_score,
       avg(overlap) AS davies_bouldin_score
FROM compared
"""


def _same_label_pair_count(columns: str) -> str:
    return f"(SELECT sum(n * (n - 1) // 2)::BIGINT FROM (SELECT count(*) AS n FROM labels GROUP BY {columns}))"


ADJUSTED_RAND_INDEX = f"""{WITH_SCORED}, labels AS (
    SELECT cluster, {_nearest_centre(_CANDIDATE_CENTRES)} AS candidate FROM scored
), pairs AS (
    SELECT count(*) AS customers, {_same_label_pair_count("cluster")} AS current_pairs,
           {_same_label_pair_count("candidate")} AS candidate_pairs,
           {_same_label_pair_count("cluster, candidate")} AS shared_pairs
    FROM labels
)
SELECT * EXCLUDE (chance),
       coalesce((shared_pairs - chance) / nullif((current_pairs + candidate_pairs) / 2 - chance, 0), 1)
           AS adjusted_rand_index
FROM (SELECT *, current_pairs::DOUBLE * candidate_pairs / (customers * (customers - 1) / 2) AS chance
      FROM pairs)
"""

_EARLIER_RFM = f"""{WITH_ORDERS}
SELECT customer_unique_id, cutoff - max(day) AS recency, count(*) AS frequency, sum(amount) AS monetary
FROM (SELECT *, max(day) OVER () - 180 AS cutoff FROM purchases)
WHERE day <= cutoff
GROUP BY customer_unique_id, cutoff
"""

SEGMENT_MIGRATION = f"""{WITH_SCORED}, earlier AS (
    SELECT customer_unique_id, segment
    FROM ({_cluster_assignment_query(_EARLIER_RFM)}) JOIN (SELECT DISTINCT cluster, segment FROM scored) USING (cluster)
), moves AS (
    SELECT coalesce(earlier.segment, 'Unscored') AS from_segment,
           coalesce(scored.segment, 'Unscored') AS to_segment, count(*) AS customers
    FROM earlier FULL JOIN scored USING (customer_unique_id)
    GROUP BY ALL
)
SELECT *, 100 * customers / sum(customers) OVER (PARTITION BY from_segment) AS share_pct FROM moves
"""
