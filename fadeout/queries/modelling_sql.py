"""DuckDB reference SQL for the :mod:`fadeout.queries.modelling` queries with closed-form results."""

from fadeout.queries.shared_sql import union_sql
from fadeout.schema import FEATURES

CATEGORY_INDEXES = union_sql(
    f"""
    SELECT '{name}' AS column_name, {name}::VARCHAR AS value, count(*) AS n_rows,
        (row_number() OVER (ORDER BY count(*) DESC, {name}) - 1)::INT AS value_index
    FROM churn_train WHERE gender IS NOT NULL GROUP BY {name}"""
    for name in ("gender", "churned")
)


def _min_max_scale_sql(name: str) -> str:
    min_sql = f"(SELECT min({name}) FROM churn_train)"
    range_sql = f"(SELECT nullif(max({name}) - min({name}), 0) FROM churn_train)"
    return f"coalesce((users.{name} - {min_sql}) / {range_sql}, 0.5) AS {name}"


SCALED_FEATURES = f"""
WITH indexes AS ({CATEGORY_INDEXES}),
users AS (SELECT 'train' AS split, * FROM churn_train UNION ALL SELECT 'test', * FROM churn_test)
SELECT split, user_id, {", ".join(map(_min_max_scale_sql, FEATURES))},
    genders.value_index::DOUBLE AS gender_indexed, labels.value_index::DOUBLE AS label
FROM users
JOIN indexes AS genders ON genders.column_name = 'gender' AND genders.value = gender
LEFT JOIN indexes AS labels ON labels.column_name = 'churned' AND labels.value = churned::VARCHAR"""

NAIVE_BAYES_SCORES = f"""
WITH cells AS (
    FROM ({SCALED_FEATURES})
    UNPIVOT (value FOR input IN ({", ".join(FEATURES)}, gender_indexed))),
sums AS (
    SELECT churned AS class, input, sum(value) AS total, count(*) AS n_rows
    FROM cells JOIN churn_train USING (user_id) WHERE split = 'train' GROUP BY ALL),
model AS (
    SELECT class, input, ln((total + 1) / sum(total + 1) OVER (PARTITION BY class)) AS log_weight,
        ln((n_rows + 1) / sum(n_rows + 1) OVER (PARTITION BY input)) AS log_prior
    FROM sums),
class_scores AS (
    SELECT user_id, class, max(log_prior) + sum(greatest(value, 0) * log_weight) AS log_score
    FROM cells LEFT JOIN model USING (input) WHERE split = 'test' GROUP BY ALL)
SELECT user_id, churned,
    1 / (1 + exp(max(log_score) FILTER (class = 0) - max(log_score) FILTER (class = 1)))
        AS churn_probability,
    (churn_probability > 0.5)::INT AS prediction
FROM class_scores JOIN churn_test USING (user_id) GROUP BY user_id, churned"""
