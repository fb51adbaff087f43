"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each constant reads the input tables as views named after them (``term_entries``,
``title_labels``, ``feature_terms``, ``reduced_vectors``, ``sweep_runs``, ``cluster_assignments``)
and returns the same columns as the job of the same name. The shared pieces below are CTEs.
"""

from __future__ import annotations

# Current catalogue record per row: latest update, then greatest normalised label, then title.
_LABELS = """
labels AS (
  SELECT row_id, label, title, updated_at FROM (
    SELECT row_id, nullif(lower(trim(label)), '') AS label, title, updated_at,
           row_number() OVER (PARTITION BY row_id
                              ORDER BY updated_at DESC, nullif(lower(trim(label)), '') DESC NULLS LAST,
                                       title DESC) AS rn
    FROM title_labels) WHERE rn = 1)"""

# Current non-empty cells: the latest valid entry of each cell, zeros empty the cell.
_CELLS = """
w AS (SELECT count(*) AS w FROM feature_terms),
ranked AS (
  SELECT row_id, feature, value,
         row_number() OVER (PARTITION BY row_id, feature ORDER BY loaded_at DESC, load_id DESC, value DESC) AS rn
  FROM term_entries, w
  WHERE feature IS NOT NULL AND feature >= 0 AND feature < w.w AND value IS NOT NULL AND NOT isnan(value)),
cells AS (SELECT row_id, feature, value FROM ranked WHERE rn = 1 AND value <> 0),
rows_ AS (SELECT row_id FROM term_entries UNION SELECT row_id FROM title_labels)"""

_MATRIX = """
arrs AS (SELECT row_id, list(feature ORDER BY feature) AS indices, list(value ORDER BY feature) AS vals
         FROM cells GROUP BY row_id),
matrix AS (
  SELECT r.row_id, l.label, coalesce(a.indices, []::INT[]) AS indices, coalesce(a.vals, []::DOUBLE[]) AS vals
  FROM rows_ r LEFT JOIN arrs a USING (row_id) LEFT JOIN labels l USING (row_id))"""

_RUNS = """
dist_runs AS (SELECT DISTINCT * FROM sweep_runs),
runs AS (
  SELECT study, run_seq,
    concat_ws('_', algorithm, representation,
      'n_clusters-' || CAST(CAST(p_k AS BIGINT) AS VARCHAR),
      'random_state-' || CAST(CAST(p_rs AS BIGINT) AS VARCHAR),
      'eps-' || CAST(p_eps AS VARCHAR),
      'min_samples-' || CAST(CAST(p_ms AS BIGINT) AS VARCHAR),
      'metric-' || param_metric) AS run_id,
    n_clusters_found, n_noise,
    CASE WHEN isnan(silhouette) THEN NULL ELSE silhouette END AS silhouette,
    CASE WHEN isnan(davies_bouldin) THEN NULL ELSE davies_bouldin END AS davies_bouldin,
    CASE WHEN isnan(calinski_harabasz) THEN NULL ELSE calinski_harabasz END AS calinski_harabasz,
    CASE WHEN isnan(ari) THEN NULL ELSE ari END AS ari,
    CASE WHEN isnan(nmi) THEN NULL ELSE nmi END AS nmi,
    algorithm, representation, input_type,
    CASE WHEN isnan(runtime_sec) THEN NULL ELSE runtime_sec END AS runtime_sec,
    model_saved, model_save_error,
    CAST(p_k AS INTEGER) AS param_n_clusters, CAST(p_rs AS INTEGER) AS param_random_state,
    p_eps AS param_eps, CAST(p_ms AS INTEGER) AS param_min_samples, param_metric
  FROM (SELECT *,
          CASE WHEN isnan(param_n_clusters) THEN NULL ELSE param_n_clusters END AS p_k,
          CASE WHEN isnan(param_random_state) THEN NULL ELSE param_random_state END AS p_rs,
          CASE WHEN isnan(param_eps) THEN NULL ELSE param_eps END AS p_eps,
          CASE WHEN isnan(param_min_samples) THEN NULL ELSE param_min_samples END AS p_ms
        FROM dist_runs))"""

_ASSIGN = """
assign AS (SELECT DISTINCT study, run_key, row_id, cluster FROM cluster_assignments)"""

_VALID = """
vecs AS (SELECT DISTINCT study, row_id, features FROM reduced_vectors),
valid AS (SELECT study, row_id, features FROM vecs
          WHERE features IS NOT NULL AND len(features) = 100
            AND NOT list_bool_or(list_transform(features, lambda x: isnan(x))))"""

_BEST_ARI = """
best AS (
  SELECT * FROM (
    SELECT study, algorithm, representation, run_id, run_seq, ari AS value,
           row_number() OVER (PARTITION BY study, algorithm, representation ORDER BY ari DESC, run_seq) AS rn
    FROM runs WHERE ari IS NOT NULL) WHERE rn = 1)"""

CURRENT_LABELS = f"WITH {_LABELS} SELECT row_id, label, title, updated_at FROM labels"

MATRIX_PROFILE = f"""
WITH {_CELLS}
SELECT (SELECT count(*) FROM rows_) AS n_rows, (SELECT w FROM w) AS n_cols, (SELECT count(*) FROM cells) AS nnz,
       1 - (SELECT count(*) FROM cells) / ((SELECT count(*) FROM rows_) * (SELECT w FROM w))::DOUBLE AS sparsity"""

CLASS_DISTRIBUTION = f"""
WITH {_LABELS}, {_CELLS}
SELECT l.label, count(*) AS n FROM rows_ r LEFT JOIN labels l USING (row_id) GROUP BY l.label"""

DUPLICATE_ROWS_PREFIX = f"""
WITH {_LABELS}, {_CELLS}, {_MATRIX},
checked AS (SELECT * FROM matrix ORDER BY row_id LIMIT 5000)
SELECT count(*) AS n_checked,
       (SELECT count(*) FROM (SELECT DISTINCT indices, vals FROM checked)) AS n_unique,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT indices, vals FROM checked)) AS n_duplicates
FROM checked"""

DUPLICATE_ROW_GROUPS = f"""
WITH {_LABELS}, {_CELLS}, {_MATRIX}
SELECT min(row_id) AS first_row_id, count(*) AS n_rows, CAST(len(indices) AS INTEGER) AS nnz,
       count(DISTINCT label) AS n_labels
FROM matrix GROUP BY indices, vals HAVING count(*) >= 2"""

COLUMN_ACTIVITY = f"""
WITH {_CELLS},
cnt AS (SELECT feature, count(*) AS rows FROM cells GROUP BY feature)
SELECT f.feature, f.term, f.kind, coalesce(c.rows, 0) AS rows, coalesce(c.rows, 0) = 0 AS empty,
       coalesce(c.rows, 0) = (SELECT count(*) FROM rows_) AS full
FROM feature_terms f LEFT JOIN cnt c USING (feature)"""

DROP_EMPTY_COLUMNS = f"""
WITH {_CELLS}
SELECT feature, CAST(row_number() OVER (ORDER BY feature) - 1 AS INTEGER) AS new_feature
FROM (SELECT DISTINCT feature FROM cells)"""

COLUMN_SCALES = f"""
WITH {_CELLS}
SELECT feature, CAST(row_number() OVER (ORDER BY feature) - 1 AS INTEGER) AS new_feature, max(abs(value)) AS scale
FROM cells GROUP BY feature"""

INSPECT_TERM_MATRIX = f"""
WITH {_LABELS}, {_CELLS}, {_MATRIX},
checked AS (SELECT * FROM matrix ORDER BY row_id LIMIT 5000),
cnt AS (SELECT feature, count(*) AS rows FROM cells GROUP BY feature),
act AS (SELECT coalesce(c.rows, 0) AS rows FROM feature_terms f LEFT JOIN cnt c USING (feature))
SELECT (SELECT count(*) FROM rows_) AS n_rows, (SELECT w FROM w) AS n_cols, (SELECT count(*) FROM cells) AS nnz,
       1 - (SELECT count(*) FROM cells) / ((SELECT count(*) FROM rows_) * (SELECT w FROM w))::DOUBLE AS sparsity,
       (SELECT count(DISTINCT label) FROM matrix) AS n_classes,
       (SELECT count(*) FROM matrix WHERE label IS NULL) AS n_unlabelled,
       (SELECT count(*) FROM checked) AS dup_checked,
       (SELECT count(*) FROM (SELECT DISTINCT indices, vals FROM checked)) AS dup_unique,
       (SELECT count(*) FROM checked) - (SELECT count(*) FROM (SELECT DISTINCT indices, vals FROM checked)) AS dup_duplicates,
       (SELECT count(*) FROM act WHERE rows = 0) AS empty_columns,
       (SELECT count(*) FROM act WHERE rows = (SELECT count(*) FROM rows_)) AS full_columns"""

MERGE_LATE_ENTRIES = """
WITH w AS (SELECT count(*) AS w FROM feature_terms),
valid AS (SELECT * FROM term_entries, w
          WHERE feature IS NOT NULL AND feature >= 0 AND feature < w.w AND value IS NOT NULL AND NOT isnan(value)),
base AS (SELECT row_id, feature, value FROM (
           SELECT *, row_number() OVER (PARTITION BY row_id, feature ORDER BY loaded_at DESC, load_id DESC, value DESC) rn
           FROM valid WHERE loaded_at < TIMESTAMPTZ '2025-07-01 00:00:00+00') WHERE rn = 1 AND value <> 0),
full_ AS (SELECT row_id, feature, value FROM (
           SELECT *, row_number() OVER (PARTITION BY row_id, feature ORDER BY loaded_at DESC, load_id DESC, value DESC) rn
           FROM valid) WHERE rn = 1 AND value <> 0)
SELECT coalesce(b.row_id, f.row_id) AS row_id, coalesce(b.feature, f.feature) AS feature,
       b.value AS old_value, f.value AS new_value
FROM base b FULL OUTER JOIN full_ f ON b.row_id = f.row_id AND b.feature = f.feature
WHERE b.value IS DISTINCT FROM f.value"""

VALIDATE_REDUCED_VECTORS = """
WITH v AS (SELECT DISTINCT study, row_id, features FROM reduced_vectors)
SELECT study, row_id, CAST(len(features) AS INTEGER) AS width,
       CASE WHEN features IS NULL THEN 'null' WHEN len(features) <> 100 THEN 'width'
            WHEN list_bool_or(list_transform(features, lambda x: isnan(x))) THEN 'nan' ELSE 'ok' END AS status
FROM v"""

CLASS_PROJECTION = f"""
WITH {_LABELS}, {_VALID}
SELECT v.study, v.row_id, l.label, v.features[1] AS x, v.features[2] AS y, v.features[3] AS z
FROM valid v LEFT JOIN labels l USING (row_id)"""

LOAD_RUN_METRICS = f"""
WITH {_RUNS}
SELECT study, run_seq, run_id, n_clusters_found, n_noise, silhouette, davies_bouldin, calinski_harabasz, ari, nmi,
       algorithm, representation, input_type, runtime_sec, model_saved, model_save_error, param_n_clusters,
       param_random_state, param_eps, param_min_samples, param_metric
FROM runs"""

BEST_RUN_PER_GROUP = f"""
WITH {_RUNS},
long AS (
  SELECT study, algorithm, representation, run_id, run_seq, 'ari' AS metric, ari AS value FROM runs
  UNION ALL SELECT study, algorithm, representation, run_id, run_seq, 'nmi', nmi FROM runs
  UNION ALL SELECT study, algorithm, representation, run_id, run_seq, 'silhouette', silhouette FROM runs),
best AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY study, metric, algorithm, representation ORDER BY value DESC, run_seq) AS rn
  FROM long WHERE value IS NOT NULL) WHERE rn = 1)
SELECT study, metric, algorithm, representation, run_id, run_seq, value,
       CAST(row_number() OVER (PARTITION BY study, metric ORDER BY value DESC, run_seq) AS INTEGER) AS rank,
       algorithm || chr(10) || representation AS model_label
FROM best"""

REPRESENTATIVE_RUNS = f"""
WITH {_RUNS}, {_BEST_ARI},
pick AS (
  SELECT study, run_seq FROM (SELECT *, row_number() OVER (PARTITION BY study ORDER BY value DESC, run_seq) r
                              FROM best WHERE representation = 'full_sparse') WHERE r = 1
  UNION SELECT study, run_seq FROM (SELECT *, row_number() OVER (PARTITION BY study ORDER BY value DESC, run_seq) r
                              FROM best WHERE representation <> 'full_sparse') WHERE r = 1
  UNION SELECT study, run_seq FROM (SELECT *, row_number() OVER (PARTITION BY study, algorithm ORDER BY value DESC, run_seq) r
                              FROM best) WHERE r = 1)
SELECT r.study, r.run_id, r.run_seq, r.algorithm, r.representation, r.ari, r.n_clusters_found, r.n_noise
FROM runs r JOIN pick p USING (study, run_seq)"""

RUNTIME_OF_BEST_RUNS = f"""
WITH {_RUNS}, {_BEST_ARI}
SELECT b.study, b.algorithm, b.representation, b.run_id, r.runtime_sec,
       CAST(row_number() OVER (PARTITION BY b.study ORDER BY r.runtime_sec DESC, b.run_seq) AS INTEGER) AS rank,
       b.algorithm || chr(10) || b.representation AS model_label
FROM best b JOIN runs r USING (study, run_seq) WHERE r.runtime_sec IS NOT NULL"""

DBSCAN_GRID = f"""
WITH {_RUNS}
SELECT study, representation, param_eps AS eps, param_min_samples AS min_samples, run_id, n_clusters_found, n_noise,
       silhouette, ari, nmi
FROM runs WHERE algorithm = 'dbscan' AND param_eps IS NOT NULL AND param_min_samples IS NOT NULL"""

DBSCAN_HEATMAP = f"""
WITH {_RUNS}
SELECT study, representation, param_min_samples AS min_samples,
       max(ari) FILTER (WHERE param_eps = 0.3) AS eps_0_3, max(ari) FILTER (WHERE param_eps = 0.5) AS eps_0_5,
       max(ari) FILTER (WHERE param_eps = 0.7) AS eps_0_7, max(ari) FILTER (WHERE param_eps = 1.0) AS eps_1_0,
       max(ari) FILTER (WHERE param_eps = 1.5) AS eps_1_5
FROM runs WHERE algorithm = 'dbscan' AND param_eps IS NOT NULL AND param_min_samples IS NOT NULL AND ari IS NOT NULL
GROUP BY study, representation, param_min_samples"""

K_GRID = f"""
WITH {_RUNS}
SELECT study, algorithm, representation, param_n_clusters AS k, run_id, silhouette, davies_bouldin, calinski_harabasz,
       ari, nmi, runtime_sec
FROM runs WHERE algorithm IN ('minibatch_kmeans', 'agglomerative', 'gmm', 'birch') AND param_n_clusters IS NOT NULL"""

K_SELECTION_CURVE = f"""
WITH {_RUNS},
k AS (SELECT * FROM runs WHERE algorithm IN ('minibatch_kmeans', 'agglomerative', 'gmm', 'birch')
                         AND param_n_clusters IS NOT NULL),
long AS (SELECT study, algorithm, representation, param_n_clusters AS k, 'ari' AS metric, ari AS value FROM k
         UNION ALL SELECT study, algorithm, representation, param_n_clusters, 'nmi', nmi FROM k
         UNION ALL SELECT study, algorithm, representation, param_n_clusters, 'silhouette', silhouette FROM k)
SELECT study, algorithm, representation, k, metric, max(value) AS value
FROM long WHERE value IS NOT NULL GROUP BY ALL"""

RUN_CAPTIONS = f"""
WITH {_RUNS}
SELECT study, run_id, algorithm || chr(10) || representation AS model_label,
       algorithm || ' on ' || representation || ' | ARI=' || coalesce(printf('%.4f', ari), 'nan')
         || ' | clusters=' || CAST(n_clusters_found AS VARCHAR) || ' | noise=' || CAST(n_noise AS VARCHAR) AS caption
FROM runs"""

WRITE_RUN_CONFIGS = f"""
WITH {_RUNS}
SELECT study, run_id, algorithm, representation, input_type, param_n_clusters AS n_clusters,
       param_random_state AS random_state, param_eps AS eps, param_min_samples AS min_samples, param_metric AS metric
FROM runs"""

CLUSTER_PROJECTION = f"""
WITH {_RUNS}, {_BEST_ARI}, {_ASSIGN}, {_VALID},
pick AS (
  SELECT study, run_seq FROM (SELECT *, row_number() OVER (PARTITION BY study ORDER BY value DESC, run_seq) r
                              FROM best WHERE representation = 'full_sparse') WHERE r = 1
  UNION SELECT study, run_seq FROM (SELECT *, row_number() OVER (PARTITION BY study ORDER BY value DESC, run_seq) r
                              FROM best WHERE representation <> 'full_sparse') WHERE r = 1
  UNION SELECT study, run_seq FROM (SELECT *, row_number() OVER (PARTITION BY study, algorithm ORDER BY value DESC, run_seq) r
                              FROM best) WHERE r = 1),
chosen AS (SELECT r.study, r.run_id FROM runs r JOIN pick p USING (study, run_seq))
SELECT a.study, c.run_id, a.row_id, a.cluster,
       CASE WHEN a.cluster = -1 THEN 'noise (-1)' ELSE CAST(a.cluster AS VARCHAR) END AS series,
       v.features[1] AS x, v.features[2] AS y, v.features[3] AS z
FROM assign a JOIN chosen c ON a.study = c.study AND a.run_key = c.run_id
JOIN valid v ON v.study = a.study AND v.row_id = a.row_id"""

CLUSTER_COUNTS = f"""
WITH {_ASSIGN}
SELECT study, run_key, count(*) AS n_rows, count(DISTINCT cluster) FILTER (WHERE cluster <> -1) AS n_clusters_found,
       count(*) FILTER (WHERE cluster = -1) AS n_noise
FROM assign GROUP BY study, run_key"""

CLUSTER_SIZES = f"""
WITH {_ASSIGN}
SELECT study, run_key, cluster, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY study, run_key) AS share
FROM assign GROUP BY study, run_key, cluster"""

_CONTINGENCY = f"""
{_LABELS}, {_ASSIGN},
cont AS (SELECT a.study, a.run_key, l.label, a.cluster, count(*) AS n
         FROM assign a JOIN labels l USING (row_id) WHERE l.label IS NOT NULL GROUP BY ALL),
runs_ AS (SELECT DISTINCT study, run_key FROM assign)"""

CONTINGENCY_TABLE = f"WITH {_CONTINGENCY} SELECT study, run_key, label, cluster, n FROM cont"

ADJUSTED_RAND = f"""
WITH {_CONTINGENCY},
s AS (SELECT study, run_key, sum(n * (n - 1) / 2.0) AS s, sum(n) AS n FROM cont GROUP BY ALL),
a AS (SELECT study, run_key, sum(a * (a - 1) / 2.0) AS a FROM
        (SELECT study, run_key, label, sum(n) AS a FROM cont GROUP BY ALL) GROUP BY ALL),
b AS (SELECT study, run_key, sum(b * (b - 1) / 2.0) AS b FROM
        (SELECT study, run_key, cluster, sum(n) AS b FROM cont GROUP BY ALL) GROUP BY ALL),
j AS (SELECT r.study, r.run_key, coalesce(s.s, 0) AS s, coalesce(s.n, 0)::DOUBLE AS n,
             coalesce(a.a, 0) AS a, coalesce(b.b, 0) AS b
      FROM runs_ r LEFT JOIN s USING (study, run_key) LEFT JOIN a USING (study, run_key) LEFT JOIN b USING (study, run_key)),
e AS (SELECT *, CASE WHEN n * (n - 1) / 2 = 0 THEN 0.0 ELSE a * b / (n * (n - 1) / 2) END AS e FROM j)
SELECT study, run_key, CASE WHEN (a + b) / 2 = e THEN 1.0 ELSE (s - e) / ((a + b) / 2 - e) END AS ari FROM e"""

NORMALIZED_MUTUAL_INFO = f"""
WITH {_CONTINGENCY},
tot AS (SELECT study, run_key, sum(n)::DOUBLE AS t FROM cont GROUP BY ALL),
a AS (SELECT study, run_key, label, sum(n)::DOUBLE AS a FROM cont GROUP BY ALL),
b AS (SELECT study, run_key, cluster, sum(n)::DOUBLE AS b FROM cont GROUP BY ALL),
mi AS (SELECT c.study, c.run_key, sum(c.n / t.t * ln(t.t * c.n / (a.a * b.b))) AS mi
       FROM cont c JOIN tot t USING (study, run_key) JOIN a USING (study, run_key, label)
       JOIN b USING (study, run_key, cluster) GROUP BY ALL),
ha AS (SELECT study, run_key, -sum(a / t * ln(a / t)) AS h, count(*) AS k FROM a JOIN tot USING (study, run_key) GROUP BY ALL),
hb AS (SELECT study, run_key, -sum(b / t * ln(b / t)) AS h, count(*) AS k FROM b JOIN tot USING (study, run_key) GROUP BY ALL),
j AS (SELECT r.study, r.run_key, greatest(coalesce(mi.mi, 0), 0) AS mi, coalesce(ha.h, 0) AS hc, coalesce(hb.h, 0) AS hk,
             coalesce(ha.k, 0) AS kc, coalesce(hb.k, 0) AS kk
      FROM runs_ r LEFT JOIN mi USING (study, run_key) LEFT JOIN ha USING (study, run_key) LEFT JOIN hb USING (study, run_key))
SELECT study, run_key,
       CASE WHEN kc <= 1 AND kk <= 1 THEN 1.0 WHEN mi = 0 THEN 0.0
            ELSE mi / greatest((hc + hk) / 2, 2.220446049250313e-16) END AS nmi
FROM j"""

WRITE_CLUSTER_ASSIGNMENTS = f"WITH {_ASSIGN} SELECT study, run_key AS run_id, row_id, cluster FROM assign"

RUNS_MISSING_ASSIGNMENTS = f"""
WITH {_RUNS}, {_ASSIGN}
SELECT study, run_id, run_seq, algorithm, representation FROM runs r
WHERE NOT EXISTS (SELECT 1 FROM assign a WHERE a.study = r.study AND a.run_key = r.run_id)"""

ASSIGNMENTS_FOR_RUNS = f"""
WITH {_RUNS}, {_ASSIGN}
SELECT a.study, a.run_key AS run_id, a.row_id, a.cluster FROM assign a
WHERE EXISTS (SELECT 1 FROM runs r WHERE r.study = a.study AND r.run_id = a.run_key)"""

ORPHAN_ASSIGNMENTS = f"""
WITH {_RUNS}, {_ASSIGN},
sample AS (SELECT DISTINCT study, row_id FROM reduced_vectors),
per AS (SELECT a.study, a.run_key, count(*) AS n_rows,
               count(*) FILTER (WHERE s.row_id IS NULL) AS unknown_rows
        FROM assign a LEFT JOIN sample s ON s.study = a.study AND s.row_id = a.row_id GROUP BY ALL)
SELECT p.study, p.run_key, p.n_rows,
       EXISTS (SELECT 1 FROM runs r WHERE r.study = p.study AND r.run_id = p.run_key) AS has_metrics, p.unknown_rows
FROM per p
WHERE NOT EXISTS (SELECT 1 FROM runs r WHERE r.study = p.study AND r.run_id = p.run_key) OR p.unknown_rows > 0"""

METRICS_RECHECK = f"""
WITH {_RUNS}, {_ASSIGN},
sample AS (SELECT DISTINCT study, row_id FROM reduced_vectors),
found AS (SELECT a.study, a.run_key, count(DISTINCT a.cluster) FILTER (WHERE a.cluster <> -1) AS c,
                 count(*) FILTER (WHERE a.cluster = -1) AS nz
          FROM assign a JOIN sample s USING (study, row_id) GROUP BY ALL)
SELECT r.study, r.run_id, r.n_clusters_found AS stored_clusters, coalesce(f.c, 0) AS found_clusters,
       r.n_noise AS stored_noise, coalesce(f.nz, 0) AS found_noise,
       r.n_clusters_found = coalesce(f.c, 0) AND r.n_noise = coalesce(f.nz, 0) AS matches
FROM runs r LEFT JOIN found f ON f.study = r.study AND f.run_key = r.run_id
WHERE EXISTS (SELECT 1 FROM assign a WHERE a.study = r.study AND a.run_key = r.run_id)"""

CLUSTER_TERM_PROFILE = f"""
WITH {_CELLS}, {_ASSIGN},
members AS (SELECT * FROM assign WHERE cluster <> -1 AND row_id IN (SELECT row_id FROM rows_)),
sizes AS (SELECT study, run_key, cluster, count(*) AS m FROM members GROUP BY ALL),
hits AS (SELECT m.study, m.run_key, m.cluster, c.feature, count(*) AS h
         FROM members m JOIN cells c USING (row_id) GROUP BY ALL),
sh AS (SELECT h.*, h.h / s.m AS share,
              row_number() OVER (PARTITION BY h.study, h.run_key, h.cluster ORDER BY h.h / s.m DESC, h.feature) AS rank
       FROM hits h JOIN sizes s USING (study, run_key, cluster))
SELECT study, run_key, cluster, CAST(rank AS INTEGER) AS rank, feature, f.term, share
FROM sh JOIN feature_terms f USING (feature) WHERE rank <= 5"""

DBSCAN_CORE_POINTS = f"""
WITH {_VALID},
p AS (SELECT study, row_id, features[1:20] AS f FROM valid),
d AS (SELECT a.study, a.row_id, sqrt(list_sum(list_transform(list_zip(a.f, b.f), lambda t: (t[1] - t[2]) ^ 2))) AS dist
      FROM p a JOIN p b ON a.study = b.study),
settings AS (SELECT * FROM (VALUES (0.3), (0.5), (0.7), (1.0), (1.5)) e(eps),
                           (VALUES (5), (10)) m(min_samples))
SELECT d.study, s.eps, s.min_samples, d.row_id, count(*) FILTER (WHERE d.dist <= s.eps + 1e-9) AS neighbours,
       count(*) FILTER (WHERE d.dist <= s.eps + 1e-9) >= s.min_samples AS is_core
FROM d, settings s GROUP BY d.study, s.eps, s.min_samples, d.row_id"""

_DENSE_SCORED = f"""
{_LABELS}, {_ASSIGN}, {_VALID},
scored AS (
  SELECT a.study, a.run_key, a.row_id, a.cluster,
         v.features[1:CAST(regexp_extract(a.run_key, '_svd_(\\d+)_', 1) AS INTEGER)] AS f
  FROM assign a JOIN labels l USING (row_id) JOIN valid v ON v.study = a.study AND v.row_id = a.row_id
  WHERE l.label IS NOT NULL AND regexp_matches(a.run_key, '_svd_\\d+_')),
gate AS (SELECT study, run_key, count(*) AS n, count(DISTINCT cluster) FILTER (WHERE cluster <> -1) AS c,
                count(DISTINCT cluster) AS k FROM scored GROUP BY ALL),
ok AS (SELECT * FROM gate WHERE c >= 2 AND c < n AND k >= 2 AND k <= n - 1),
runs_ AS (SELECT DISTINCT study, run_key FROM assign)"""

CALINSKI_HARABASZ = f"""
WITH {_DENSE_SCORED},
x AS (SELECT s.*, u.i, s.f[u.i] AS v FROM scored s JOIN ok USING (study, run_key),
      LATERAL (SELECT unnest(range(1, len(s.f) + 1)) AS i) u),
cm AS (SELECT study, run_key, cluster, i, avg(v) AS m, count(*) AS ni FROM x GROUP BY ALL),
gm AS (SELECT study, run_key, i, avg(v) AS m FROM x GROUP BY ALL),
w AS (SELECT x.study, x.run_key, sum((x.v - cm.m) ^ 2) AS w FROM x JOIN cm USING (study, run_key, cluster, i) GROUP BY ALL),
b AS (SELECT cm.study, cm.run_key, sum(cm.ni * (cm.m - gm.m) ^ 2) AS b FROM cm JOIN gm USING (study, run_key, i) GROUP BY ALL),
res AS (SELECT ok.study, ok.run_key,
               CASE WHEN w.w = 0 THEN 1.0 ELSE (b.b / (ok.k - 1)) / (w.w / (ok.n - ok.k)) END AS calinski_harabasz
        FROM ok JOIN w USING (study, run_key) JOIN b USING (study, run_key))
SELECT r.study, r.run_key, res.calinski_harabasz FROM runs_ r LEFT JOIN res USING (study, run_key)"""

DAVIES_BOULDIN = f"""
WITH {_DENSE_SCORED},
x AS (SELECT s.*, u.i, s.f[u.i] AS v FROM scored s JOIN ok USING (study, run_key),
      LATERAL (SELECT unnest(range(1, len(s.f) + 1)) AS i) u),
cm AS (SELECT study, run_key, cluster, i, avg(v) AS m FROM x GROUP BY ALL),
rd AS (SELECT x.study, x.run_key, x.cluster, x.row_id, sqrt(sum((x.v - cm.m) ^ 2)) AS d
       FROM x JOIN cm USING (study, run_key, cluster, i) GROUP BY ALL),
sp AS (SELECT study, run_key, cluster, avg(d) AS s FROM rd GROUP BY ALL),
cd AS (SELECT a.study, a.run_key, a.cluster AS ci, b.cluster AS cj, sqrt(sum((a.m - b.m) ^ 2)) AS d
       FROM cm a JOIN cm b ON a.study = b.study AND a.run_key = b.run_key AND a.i = b.i AND a.cluster <> b.cluster
       GROUP BY ALL),
r AS (SELECT cd.study, cd.run_key, cd.ci, max(CASE WHEN cd.d = 0 THEN 0 ELSE (si.s + sj.s) / cd.d END) AS r
      FROM cd JOIN sp si ON si.study = cd.study AND si.run_key = cd.run_key AND si.cluster = cd.ci
      JOIN sp sj ON sj.study = cd.study AND sj.run_key = cd.run_key AND sj.cluster = cd.cj GROUP BY ALL),
res AS (SELECT study, run_key, avg(r) AS davies_bouldin FROM r GROUP BY ALL)
SELECT q.study, q.run_key, res.davies_bouldin FROM runs_ q LEFT JOIN res USING (study, run_key)"""

SILHOUETTE_DENSE = f"""
WITH {_DENSE_SCORED},
sc AS (SELECT s.* FROM scored s JOIN ok USING (study, run_key)),
pd_ AS (SELECT a.study, a.run_key, a.row_id, a.cluster AS own, b.cluster AS other,
               sqrt(list_sum(list_transform(list_zip(a.f, b.f), lambda t: (t[1] - t[2]) ^ 2))) AS d
        FROM sc a JOIN sc b ON a.study = b.study AND a.run_key = b.run_key AND a.row_id <> b.row_id),
per AS (SELECT study, run_key, row_id, own, other, avg(d) AS md FROM pd_ GROUP BY ALL),
ab AS (SELECT study, run_key, row_id, max(md) FILTER (WHERE other = own) AS a,
              min(md) FILTER (WHERE other <> own) AS b FROM per GROUP BY ALL),
s AS (SELECT sc.study, sc.run_key, sc.row_id,
             CASE WHEN ab.a IS NULL OR ab.b IS NULL OR greatest(ab.a, ab.b) = 0 THEN 0.0
                  ELSE (ab.b - ab.a) / greatest(ab.a, ab.b) END AS s
      FROM sc LEFT JOIN ab USING (study, run_key, row_id))
SELECT q.study, q.run_key, r.silhouette FROM runs_ q
LEFT JOIN (SELECT study, run_key, avg(s) AS silhouette FROM s GROUP BY ALL) r USING (study, run_key)
WHERE q.run_key NOT LIKE '%full_sparse%'"""

STREAMING_CLASS_COUNTS = f"WITH {_LABELS} SELECT label, count(*) AS n FROM labels GROUP BY label"

STREAMING_CLUSTER_COUNTS = CLUSTER_COUNTS

STREAMING_COLUMN_ACTIVITY = f"""
WITH {_CELLS},
cnt AS (SELECT feature, count(*) AS rows FROM cells GROUP BY feature)
SELECT f.feature, coalesce(c.rows, 0) AS rows FROM feature_terms f LEFT JOIN cnt c USING (feature)"""

STREAMING_RUN_LEADERBOARD = f"""
WITH {_RUNS}, {_BEST_ARI}
SELECT study, algorithm, representation, run_id, run_seq, value,
       CAST(row_number() OVER (PARTITION BY study ORDER BY value DESC, run_seq) AS INTEGER) AS rank
FROM best"""

COMPARE_CONFIGURATIONS = f"""
WITH {_RUNS},
scores AS (
  SELECT 'ari' AS metric, study, algorithm, representation, run_id, ari AS value FROM runs
  UNION ALL SELECT 'nmi', study, algorithm, representation, run_id, nmi FROM runs
  UNION ALL SELECT 'silhouette', study, algorithm, representation, run_id, silhouette FROM runs),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY metric, study ORDER BY value DESC) AS r FROM scores WHERE value IS NOT NULL)
SELECT metric, algorithm, representation, run_id, count(DISTINCT study) AS studies, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value, avg(r) AS mean_rank
FROM ranked GROUP BY ALL"""

# Agreement of two runs from the pair counts of their contingency table; each ordered pair is counted by itself.
RUN_AGREEMENT = """
WITH a AS (SELECT DISTINCT study, run_key, row_id, cluster FROM cluster_assignments),
runs AS (SELECT study, run_key FROM a GROUP BY ALL HAVING count(DISTINCT CASE WHEN cluster <> -1 THEN cluster END) >= 2),
b AS (SELECT * FROM a SEMI JOIN runs USING (study, run_key)),
t AS (SELECT x.study, x.run_key, y.run_key AS other, x.cluster AS c, y.cluster AS d, count(*)::DOUBLE AS n
      FROM b x JOIN b y ON x.study = y.study AND x.row_id = y.row_id AND x.run_key <> y.run_key GROUP BY ALL),
s AS (SELECT study, run_key, other, sum(n * (n - 1) / 2) AS both_, sum(n) AS n FROM t GROUP BY ALL),
k AS (SELECT study, run_key, other, sum(n * (n - 1) / 2) AS k
      FROM (SELECT study, run_key, other, c, sum(n) AS n FROM t GROUP BY ALL) GROUP BY ALL),
l AS (SELECT study, run_key, other, sum(n * (n - 1) / 2) AS l
      FROM (SELECT study, run_key, other, d, sum(n) AS n FROM t GROUP BY ALL) GROUP BY ALL),
e AS (SELECT study, run_key, other, both_, (k + l) / 2 AS top, k * l / (n * (n - 1) / 2) AS chance
      FROM s JOIN k USING (study, run_key, other) JOIN l USING (study, run_key, other) WHERE n >= 2),
r AS (SELECT study, run_key, other, CASE WHEN top = chance THEN 1.0 ELSE (both_ - chance) / (top - chance) END AS ari FROM e),
best AS (SELECT study, run_key, other, ari, row_number() OVER (PARTITION BY study, run_key ORDER BY round(ari, 9) DESC, other) AS place FROM r),
m AS (SELECT study, run_key, count(*) AS n_compared, avg(ari) AS mean_agreement FROM r GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY study ORDER BY round(mean_agreement, 9) DESC) AS rank FROM m)
SELECT study, run_key, coalesce(n_compared, 0) AS n_compared, mean_agreement, other AS closest_run, ari AS closest_agreement,
       CAST(rank AS INTEGER) AS rank
FROM runs LEFT JOIN ranked USING (study, run_key)
LEFT JOIN (SELECT study, run_key, other, ari FROM best WHERE place = 1) USING (study, run_key)"""

# Every month against every column in use up to then.
MONITOR_TERM_DRIFT = f"""
WITH {_CELLS.strip()},
born AS (SELECT row_id, strftime(min(loaded_at), '%Y-%m') AS month FROM term_entries GROUP BY row_id),
dated AS (SELECT month, feature, abs(value) AS size FROM cells JOIN born USING (row_id)),
months AS (SELECT month, count(*) AS n_titles FROM born GROUP BY month),
uses AS (SELECT m.month, d.feature, count(*) FILTER (d.month = m.month) AS p, count(*) FILTER (d.month < m.month) AS q,
                max(d.size) FILTER (d.month < m.month) AS top
         FROM months m JOIN dated d ON d.month <= m.month GROUP BY ALL),
shares AS (SELECT *, p / nullif(sum(p) OVER (PARTITION BY month), 0) AS ps, q / nullif(sum(q) OVER (PARTITION BY month), 0) AS qs FROM uses),
gaps AS (SELECT month, sum(p)::BIGINT AS n_cells, count(*) FILTER (p > 0 AND q = 0) AS new_columns,
                CASE WHEN sum(p) > 0 AND sum(q) > 0 THEN
                  sum(CASE WHEN ps > 0 THEN ps * log2(ps / ((ps + qs) / 2)) ELSE 0 END + CASE WHEN qs > 0 THEN qs * log2(qs / ((ps + qs) / 2)) ELSE 0 END) / 2
                END AS drift
         FROM shares GROUP BY month),
beyond AS (SELECT month, count(*) AS beyond_scale FROM dated JOIN uses USING (month, feature) WHERE size > top GROUP BY month)
SELECT month, n_titles, coalesce(n_cells, 0) AS n_cells, coalesce(new_columns, 0) AS new_columns, coalesce(beyond_scale, 0) AS beyond_scale, drift
FROM months LEFT JOIN gaps USING (month) LEFT JOIN beyond USING (month)"""

QUERIES = {
    "compare_configurations": COMPARE_CONFIGURATIONS,
    "streaming_class_counts": STREAMING_CLASS_COUNTS,
    "streaming_cluster_counts": STREAMING_CLUSTER_COUNTS,
    "streaming_column_activity": STREAMING_COLUMN_ACTIVITY,
    "streaming_run_leaderboard": STREAMING_RUN_LEADERBOARD,
    "current_labels": CURRENT_LABELS,
    "matrix_profile": MATRIX_PROFILE,
    "class_distribution": CLASS_DISTRIBUTION,
    "duplicate_rows_prefix": DUPLICATE_ROWS_PREFIX,
    "duplicate_row_groups": DUPLICATE_ROW_GROUPS,
    "column_activity": COLUMN_ACTIVITY,
    "drop_empty_columns": DROP_EMPTY_COLUMNS,
    "column_scales": COLUMN_SCALES,
    "inspect_term_matrix": INSPECT_TERM_MATRIX,
    "merge_late_entries": MERGE_LATE_ENTRIES,
    "validate_reduced_vectors": VALIDATE_REDUCED_VECTORS,
    "class_projection": CLASS_PROJECTION,
    "load_run_metrics": LOAD_RUN_METRICS,
    "best_run_per_group": BEST_RUN_PER_GROUP,
    "representative_runs": REPRESENTATIVE_RUNS,
    "runtime_of_best_runs": RUNTIME_OF_BEST_RUNS,
    "dbscan_grid": DBSCAN_GRID,
    "dbscan_heatmap": DBSCAN_HEATMAP,
    "k_grid": K_GRID,
    "k_selection_curve": K_SELECTION_CURVE,
    "run_captions": RUN_CAPTIONS,
    "write_run_configs": WRITE_RUN_CONFIGS,
    "cluster_projection": CLUSTER_PROJECTION,
    "cluster_counts": CLUSTER_COUNTS,
    "cluster_sizes": CLUSTER_SIZES,
    "contingency_table": CONTINGENCY_TABLE,
    "adjusted_rand": ADJUSTED_RAND,
    "normalized_mutual_info": NORMALIZED_MUTUAL_INFO,
    "write_cluster_assignments": WRITE_CLUSTER_ASSIGNMENTS,
    "runs_missing_assignments": RUNS_MISSING_ASSIGNMENTS,
    "assignments_for_runs": ASSIGNMENTS_FOR_RUNS,
    "orphan_assignments": ORPHAN_ASSIGNMENTS,
    "metrics_recheck": METRICS_RECHECK,
    "cluster_term_profile": CLUSTER_TERM_PROFILE,
    "dbscan_core_points": DBSCAN_CORE_POINTS,
    "calinski_harabasz": CALINSKI_HARABASZ,
    "davies_bouldin": DAVIES_BOULDIN,
    "run_agreement": RUN_AGREEMENT,
    "monitor_term_drift": MONITOR_TERM_DRIFT,
}
