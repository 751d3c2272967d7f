"""Reference queries for the corpus jobs that can be expressed in plain DuckDB SQL."""

_ASSIGNMENT_CTE = """
assigned_{round} AS MATERIALIZED (
    SELECT vec_id, vector, cluster,
        list_sum([(pair[1] - pair[2]) * (pair[1] - pair[2]) FOR pair IN list_zip(vector, centroid)]) AS distance
    FROM vectors, centroids_{round} QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""

_CENTROID_UPDATE_CTE = """
centroids_{following} AS MATERIALIZED (
    SELECT cluster, coalesce(mean, centroid) AS centroid FROM centroids_{round} LEFT JOIN (
        SELECT cluster, list(((total - (total % size + size) % size) // size)::BIGINT ORDER BY place) AS mean
        FROM (
            SELECT cluster, place, sum(vector[place]) AS total, count(*) AS size
            FROM assigned_{round}, range(1, 65) places(place) GROUP BY ALL
        ) GROUP BY cluster
    ) USING (cluster)
)"""

EMBEDDING_CLUSTERS = f"""
WITH vectors AS MATERIALIZED (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
centroids_0 AS MATERIALIZED (
    SELECT (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INT AS cluster, vector AS centroid
    FROM vectors QUALIFY cluster < 16
),
{",".join(f"{_ASSIGNMENT_CTE},{_CENTROID_UPDATE_CTE}".format(round=number, following=number + 1) for number in range(3))},
{_ASSIGNMENT_CTE.format(round=3)}
SELECT vec_id, cluster, distance::BIGINT AS distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia, (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned_3 JOIN centroids_3 USING (cluster)
"""

FILL_IN_MIDDLE = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units, len(units) AS n,
        [('0x' || substr(sha256('42:' || doc_id), digit, 8))::BIGINT FOR digit IN [1, 9, 17, 25]] AS draws
    FROM documents
),
cut AS (
    SELECT doc_id, whole, n,
        least(draws[1] % (n + 1), draws[2] % (n + 1)) AS first_cut,
        greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS second_cut,
        coalesce(array_to_string(units[1:first_cut], ''), '') AS prefix,
        coalesce(array_to_string(units[first_cut + 1:second_cut], ''), '') AS middle,
        coalesce(array_to_string(units[second_cut + 1:n], ''), '') AS suffix,
        CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 50 THEN 'plain'
             WHEN draws[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, length(prefix)) AS prefix_chars, if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'plain' THEN whole WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                     ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""
