import pytest
from pyspark.sql import functions as F

from eventweir.llm.plans import quality_by_source
from eventweir.llm.quality import score_quality, with_site_posteriors
from eventweir.llm.toxic_words import learn_toxic_words
from eventweir.llm.urls import url_host, url_section
from eventweir.sources.tables import load
from tests.llm.corpus import prose, words
from tests.support import rows

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def test_holdout_predictions_match_labels(spark, data_root):
    docs_df, labels_df = [
        load(spark, f"{data_root}/sf0.1", name) for name in ("documents", "labels")
    ]
    is_holdout = F.pmod(F.hash("doc_id"), F.lit(4)) == 0
    holdout_df = labels_df.filter(is_holdout).toDF("doc_id", "is_good", "is_toxic")
    recall_df = (
        quality_by_source(docs_df, labels_df.filter(~is_holdout))
        .join(holdout_df, "doc_id")
        .selectExpr(
            "avg(int(keep)) FILTER (WHERE is_good = 1 AND is_toxic = 0)",
            "avg(int(quality < 0.5)) FILTER (WHERE is_good = 0)",
            "avg(int(toxic)) FILTER (WHERE is_toxic = 1)",
        )
    )
    clean_recall, low_quality_recall, toxic_recall = recall_df.first()
    assert clean_recall > 0.99 and low_quality_recall > 0.97 and toxic_recall > 0.9


@pytest.mark.usefixtures("as_if_large")
def test_ambiguous_text_score_follows_site_prior_weighted_by_evidence(spark):
    log_odds_by_site = {
        ("good", "good/"): [4.0] * 200,
        ("good", "good/spam"): [-4.0] * 40,
        ("bad", "bad/"): [-4.0] * 200,
        ("bad", "bad/new"): [],
        ("sparse", "sparse/"): [-4.0],
        ("new", "new/"): [],
    }
    records = [
        (*site, log_odds)
        for site, observed in log_odds_by_site.items()
        for log_odds in [*observed, 0.0]
    ]
    evidence_df = spark.createDataFrame(
        [*records, ("bad", "bad/", 9.0)], "host string, path string, log_odds double"
    )
    scored_df = with_site_posteriors(evidence_df, prior_log_odds=0.0)
    ambiguous = dict(rows(scored_df.filter("log_odds = 0"), "path", "quality"))
    assert (
        ambiguous["bad/"]
        < ambiguous["sparse/"]
        < ambiguous["new/"]
        < 0.9
        < ambiguous["good/"]
    )
    assert max(ambiguous["good/spam"], ambiguous["bad/new"]) < 0.1
    assert ambiguous["new/"] == pytest.approx(
        scored_df.agg(F.avg("text_quality")).first()[0]
    )
    assert scored_df.filter("log_odds = 9").first().quality > 0.9


def test_learns_rare_toxic_word_from_shared_stem(spark):
    # The toxic words are synthetic. The last two each occur only once.
    toxic_words = [*["grumble", "grumbles", "grumbled"] * 8, "grumbler", "zonk"]
    texts = [
        (1.0, [toxic_word, *words(n, 30)]) for n, toxic_word in enumerate(toxic_words)
    ]
    texts += [(0.0, words(n, 30)) for n in range(200)] + [(None, ["grumble"])] * 50
    records = [(n, toxic, " ".join(set(text))) for n, (toxic, text) in enumerate(texts)]
    examples_df = spark.createDataFrame(
        records, "doc_id long, toxic double, words string"
    )
    assert learn_toxic_words(examples_df) == set(toxic_words) - {"zonk"}
    assert learn_toxic_words(examples_df.filter("toxic = 1")) == set()
    assert (
        learn_toxic_words(examples_df.withColumn("words", F.lit("same words"))) == set()
    )


def test_handles_edge_case_rows(spark):
    low_quality_texts = [" | ".join(prose(seed).upper().split()) for seed in range(10)]
    texts = [
        *map(prose, range(10)),
        *low_quality_texts,
        None,
        " ",
        prose(1, 200_000),
        "Fine.",
    ]
    urls = [None, "", "not a url", "https://a.test/blog/1"]
    records = [(doc_id, text, urls[doc_id % 4]) for doc_id, text in enumerate(texts)]
    records += [records[0], (None, texts[0], None)]
    docs_df = spark.createDataFrame(records, "doc_id long, text string, url string")
    docs_df = docs_df.selectExpr("*", "1 AS host", "2 AS quality", "3 AS toxic")
    labels = [(doc_id, int(doc_id < 10), None) for doc_id in range(20)]
    labels_df = spark.createDataFrame(
        [*labels, labels[0], (20, None, 1), (None, 0, 0)], LABEL_SCHEMA
    )
    site_cols = url_host(F.col("url")), url_section(F.col("url"))

    expected_keep = [*[True] * 10, *[False] * 12, True, True]
    assert rows(
        score_quality(docs_df, labels_df, *site_cols), "doc_id", "keep"
    ) == list(enumerate(expected_keep))
    unlabelled_scores_df = score_quality(docs_df, labels_df.limit(0), *site_cols)
    assert rows(unlabelled_scores_df.filter("NOT keep"), "doc_id") == [(20,), (21,)]
    assert rows(score_quality(docs_df.limit(0), labels_df, *site_cols)) == []
