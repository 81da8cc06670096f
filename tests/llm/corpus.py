"""Small synthetic corpora for testing the text operators."""

import random

from pyspark.sql.functions import lit

from tests.support import create_df, write_parquet

TEXTS_SCHEMA = "doc_id BIGINT, text STRING"
TABLES = {
    "documents": f"{TEXTS_SCHEMA}, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality BIGINT, toxic BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

# Syllables for three synthetic test languages.
SYLLABLES = {
    "ka": "ka ko ki ta to ra ro mi na".split(),
    "s\u00fc": "s\u00fc sch ung ber heit ei \u00f6l zw ck".split(),
    "ou": "ou eau \u00e9 le que \u00e7a oi eux vi".split(),
}

# Column names used by the operators themselves, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row identity salt slices size key range position weight draw origin copies node count place "
    "lines firsts kept host segments template Score Shard slot n_tokens lang_pred a.b c`d"
).split()


def words(seed, num_words, language="ka"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed, num_words, language="ka"):
    return " ".join(words(seed, num_words, language))


def create_texts_df(spark, rows):
    """Create a ``(doc_id, text)`` DataFrame with three partitions."""
    return create_df(spark, rows, TEXTS_SCHEMA).repartition(3)


def with_conflicting_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def assert_columns_preserved(result, replaced=()):
    """Assert that ``CONFLICTING_COLUMN_NAMES`` keep their values, except those in ``replaced``."""
    column_names = [name.lower() for name in result.columns]
    assert len(column_names) == len(set(column_names))
    row = result.first()
    assert all(
        row[name] == name
        for name in CONFLICTING_COLUMN_NAMES
        if name.lower() not in replaced
    )


def write_corpus(data_dir, **tables):
    """Write the corpus tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)
