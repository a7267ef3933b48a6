import math

from pyspark.sql import functions as F

from reelwise import Settings
from reelwise.functions.text import words, unigrams_and_bigrams
from reelwise.plans import content
from reelwise.sources.sinks import literal_frame
from tests.made_up import item, write_tables
from tests.support import assert_same_rows


def test_titles_are_tokenized_into_unicode_unigrams_and_bigrams(spark):
    titles = ["Café-au_lait\t2x", "cafés", "ΟΔΟΣ", "?!", ""]
    tokens_df = literal_frame(spark, zip(titles), "title string").select(
        words("title").alias("words")
    )
    assert [
        row[0] for row in tokens_df.select(unigrams_and_bigrams("words")).collect()
    ] == [
        ["café", "au_lait", "2x", "café au_lait", "au_lait 2x"],
        ["cafe", "s", "cafe s"],
        ["οδος"],
        [],
        [],
    ]


def test_long_titles_are_not_truncated(spark, tmp_path, output):
    long_title = " ".join(f"w{i}" for i in range(20_000)) + " last words"
    source = write_tables(
        tmp_path, content_metadata=[item("a", long_title), item("b", "Last, words")]
    )
    terms_df = content.title_vocabulary(spark, source, output).select("term")
    assert_same_rows(terms_df, [("last",), ("words",), ("last words",)])


def test_vocabulary_keeps_top_terms_by_frequency_then_term(spark, tmp_path, output):
    titles = ["z z z", "z", "b", "b", "a", "a", "once once once once once"]
    source = write_tables(
        tmp_path,
        content_metadata=[item(f"i{i}", title) for i, title in enumerate(titles)],
    )
    vocabulary_df = content.title_vocabulary(
        spark, source, output, Settings(vocabulary_size=2)
    )
    idf = math.log(8 / 3) + 1
    assert_same_rows(vocabulary_df, [("z", 2, 4, idf), ("a", 2, 2, idf)])


def test_constant_durations_are_unscaled_and_missing_ones_are_zero(
    spark, tmp_path, output
):
    rows = [
        item(id_, minutes=0.1, seconds=value)
        for id_, value in zip("abc", [None, math.nan, math.inf])
    ]
    features_df = content.item_features(
        spark, write_tables(tmp_path, content_metadata=rows), output
    )
    assert_same_rows(
        features_df.filter(F.col("block") == "numeric"),
        [(id_, "numeric", "minutes", 0.1) for id_ in "abc"],
    )


def test_metadata_cleaning_is_idempotent(spark, awkward, tmp_path):
    clean_df = content.content_metadata_clean(spark, awkward, str(tmp_path / "first"))
    clean_source = {"content_metadata": str(tmp_path / "first" / "clean_catalogue")}
    assert_same_rows(
        content.content_metadata_clean(spark, clean_source, str(tmp_path / "second")),
        clean_df,
    )
