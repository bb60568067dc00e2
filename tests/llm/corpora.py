"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import duckdb
from pyspark.sql import functions as F

from reelwright.runtime import create_literal_df

SYLLABLES = "ba ke li mo nu ra se ti vo zu an el ir on us gé ñi".split()

# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = (
    "size words row cell bits listed_id count n_rows digest prefix score strength start end block anchor copies "
    "name rules matches keywords component_id n_words ids _salt _section"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(seed, count):
    return " ".join(random_words(seed, count))


def apply_random_edits(words, num_edits, rng):
    """Return a copy of `words` with `num_edits` random insertions, deletions or substitutions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        new_words = [f"x{rng.getrandbits(40)}"]
        num_removed, inserted = rng.choice([(0, new_words), (1, []), (1, new_words)])
        words[pos : pos + num_removed] = inserted
    return words


def frame(spark, rows, schema="doc_id bigint, text string"):
    """Create a DataFrame from `rows`, with extra columns whose names collide with those the operators use."""
    return create_literal_df(spark, rows, schema).withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS}
    )


def uses_python_workers(df):
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )


def run_corpus_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table().to_pylist()
