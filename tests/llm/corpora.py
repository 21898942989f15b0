"""Small test corpora. All words and texts are synthetic."""

import random

import pyarrow.parquet as pq

# Names that the operators use for their own intermediate columns.
CONFLICTING_COLUMNS = """
    row row_key bytes words at seed cell bits score rejected prediction spans matches ids digest
    node class size count first rank draw host path rule verdict label features vector payload
""".split()


def words(count, seed, alphabet="aeiounrstlmdk"):
    """Generate a list of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def generate_text(count, seed, alphabet="aeiounrstlmdk"):
    return " ".join(words(count, seed, alphabet))


def create_df(spark, records, schema):
    """Create a DataFrame with at most two partitions and extra columns to test name collisions."""
    extra_columns = (
        f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "dotted.name"]
    )
    return (
        spark.createDataFrame(records, schema)
        .coalesce(2)
        .selectExpr("*", *extra_columns)
    )


def documents(spark, records):
    return create_df(spark, records, "doc_id long, text string")


def make_edge_case_documents():
    """Return records covering nulls, blanks, duplicate rows and ids, and non-ASCII text."""
    duplicate = (9001, generate_text(120, "twice"))
    return [
        (9000, None),
        duplicate,
        duplicate,
        (9002, ""),
        (9003, " \t\r\n"),
        (9004, generate_text(90, "one text")),
        (9004, generate_text(90, "another text")),
        (None, generate_text(90, "one text")),
        (None, generate_text(90, "without an id")),
        (None, None),
        (9005, "Ünïcödé 🚲 文字 " * 40),
    ]


def stored(data_dir, table_name, *columns):
    """Read the given columns of a Parquet table in ``data_dir`` as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))
