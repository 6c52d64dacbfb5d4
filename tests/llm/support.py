"""Shared test helpers: small corpora and brute-force reference implementations. All texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "sch ein ung keit ge be ver ö ü ß tz lich".split(),
    "ru": "ст но то на ен ов ни ра во ко ры щи".split(),
}
# Column names that the operators also use internally.
COLLIDING_COLUMNS = "id_key text_key row digest size word bits text_sha256 found answer n_rows key a.b".split()


def random_text(seed, n_words, lang="en"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(20)}"
    return " ".join(words)


def make_documents_df(spark, rows, n_partitions=3):
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, with extra columns to test name collisions."""
    rows = [(*row, None, None)[:4] for row in rows]
    types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    columns = {
        name: pa.array([row[i] for row in rows], types[name])
        for i, name in enumerate(types)
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in COLLIDING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        n_partitions
    )


def assert_extra_columns_unchanged(rows):
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def collect_multiset(df, *columns):
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def connected_components(ids, is_linked):
    """Return (degree, minimum id in the component, first row index in the component) for each row."""
    nodes = range(len(ids))
    neighbours = [
        [other for other in nodes if other != node and is_linked(node, other)]
        for node in nodes
    ]
    results = {}
    for root in nodes:
        if root not in results:
            component = [root]
            for node in component:
                component += [
                    other for other in neighbours[node] if other not in component
                ]
            min_id = min(
                (ids[node] for node in component if ids[node] is not None), default=None
            )
            results |= {
                node: (len(neighbours[node]), min_id, root) for node in component
            }
    return [results[node] for node in nodes]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
