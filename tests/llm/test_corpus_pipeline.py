import pytest

import corpus_pipeline
from tests.llm.brute_force import sha256
from tests.llm.corpus import prose, words
from tests.support import rows
from tests.test_executor_loss import simulate_executor_loss

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int"


@pytest.fixture
def data_dir(spark, tmp_path):
    """Write a synthetic corpus with content for each stage to remove, and return its path."""
    texts = dict(enumerate(map(prose, range(10))))
    texts |= {10 + n: "### ".join(words(-n - 10, 80)).upper() for n in range(10)}
    texts |= {
        20: f"{texts[0]}\n{prose(20)}",
        21: texts[1],
        22: "\n".join(
            " ".join(texts[2].split()[start : start + 40]) for start in (0, 40)
        ),
        23: f"{prose(23)} {prose('item', 30)}",
        24: None,
        25: "",
    }
    records = [
        (n, text, None, f"s{n % 2}", len(text or ""), 7) for n, text in texts.items()
    ]
    records += [records[3], (None, prose(99), "en", None, 1, 7)]
    labels = [(doc_id, int(doc_id < 10), 0) for doc_id in range(20)]
    tables = {
        "documents": spark.createDataFrame(records, SCHEMA),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, prose("item", 30))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_each_stage_removes_expected_content_despite_executor_loss(
    spark, data_dir, monkeypatch
):
    original_save = corpus_pipeline.saved
    stage_outputs = []

    def save_after_executor_loss(df, path):
        simulate_executor_loss(spark)
        stage_outputs.append(original_save(df, path))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "saved", save_after_executor_loss)
    tokens_df = corpus_pipeline.run(spark, data_dir)
    ids_by_stage = [
        [doc_id for (doc_id,) in rows(df, "doc_id")] for df in stage_outputs
    ]
    assert ids_by_stage == [
        [*range(10), 20, *rest] for rest in ([21, 22, 23], [22, 23], [23], [], [])
    ]
    assert rows(stage_outputs[3])[-1] == (20, prose(20), None, "s0", len(prose(20)), 7)
    assert rows(tokens_df, "doc_id", "decoded_sha256") == [
        (n, sha256(prose(n))) for n in ids_by_stage[-1]
    ]


def test_each_stage_handles_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), data_dir).isEmpty()
