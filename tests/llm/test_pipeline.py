"""Test the corpus pipeline end to end, with one injected test case per stage."""

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from spokewatch.llm.queries import default_tokenizer
from tests.compare import assert_same_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, generate_text

BENCHMARK_ITEM = generate_text(25, "benchmark item")


def write_corpus_dir(corpus_dir, docs):
    ids, texts = zip(*docs) if docs else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(
            [None if n % 9 == 0 else "xx" for n in range(len(docs))], pa.string()
        ),
        "n_chars": pa.nulls(len(docs), pa.int64()),
    }
    columns |= {
        name: pa.nulls(len(docs), pa.string())
        for name in [*CONFLICTING_COLUMNS, "dotted.name"]
    }
    pq.write_table(pa.table(columns), corpus_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, monkeypatch
):
    clean = [(n, generate_text(150, n)) for n in range(30)] + [
        (None, generate_text(30_000, "long"))
    ]
    # This is a fake password, used only for testing.
    text_with_secret = generate_text(50, "leak") + " password: hunter2hunter2 end"
    injected = [
        *[(100, None), (101, ""), (102, "404 500"), (103, text_with_secret)],
        *[clean[0], (104, clean[1][1]), (105, clean[2][1] + " and more")],
        (106, f"{generate_text(60, 'host')} {BENCHMARK_ITEM}"),
    ]
    corpus_dir = write_corpus_dir(tmp_path, clean + injected)
    stage_schemas = []
    original = corpus_pipeline.written

    def record_schema(docs):
        stage_schemas.append(docs.dtypes)
        return original(docs)

    monkeypatch.setattr(corpus_pipeline, "written", record_schema)
    tokens = corpus_pipeline.run(spark, corpus_dir)

    assert (
        stage_schemas
        == [spark.read.parquet(f"{corpus_dir}/documents.parquet").dtypes] * 4
    )
    tokenizer = Tokenizer.from_file(default_tokenizer())
    retained = [*clean, (103, generate_text(50, "leak") + " [REDACTED] end")]
    expected = [
        (n, tokenizer.encode(text, add_special_tokens=False).ids)
        for n, text in retained
    ]
    assert_same_rows(tokens.select("doc_id", "ids"), expected)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus_dir(tmp_path, [])).isEmpty()
