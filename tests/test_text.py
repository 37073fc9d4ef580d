from pyspark.sql import functions as F

from helpwise.functions.text import clean_ascii, clean_punct, clean_words, text_shape_columns, whitespace_pieces, wordlist_columns
from helpwise.operators.features import add_wordlist_columns

ROWS = [
    (1, "Great product! Visit http://example.com for more", 5),
    (2, "Terrible experience... DON'T BUY!!!!", 0),
    (3, "<b>Good</b> value, would buy again.", 10),
    (4, None, 0),
    (5, "", 0),
    (6, "   \t ", 0),
    (7, "Très bien — café crème 😀", 1),
]


def frame(spark):
    return spark.createDataFrame(ROWS, "id long, review_text string, helpful_votes long")


def test_profiles_on_the_documented_row(spark):
    r = frame(spark).where("id = 2").select(clean_ascii(F.col("review_text")).alias("a"),
                                            clean_punct(F.col("review_text")).alias("p"),
                                            clean_words(F.col("review_text")).alias("w")).first()
    assert r["a"] == "terrible experience... don t buy!!!!"
    assert r["p"] == "terrible experience... dont buy!!!!"
    assert r["w"] == "terrible experience don t buy"


def test_null_handling_per_profile(spark):
    r = frame(spark).where("id = 4").select(clean_ascii(F.col("review_text")).alias("a"),
                                            clean_punct(F.col("review_text")).alias("p"),
                                            clean_words(F.col("review_text")).alias("w")).first()
    assert r["a"] == "" and r["p"] == "" and r["w"] is None


def test_links_markup_and_unicode(spark):
    rows = {r["id"]: r for r in frame(spark).select("id", clean_ascii(F.col("review_text")).alias("a"),
                                                     clean_punct(F.col("review_text")).alias("p")).collect()}
    assert "http" not in rows[1]["a"] and "example" not in rows[1]["a"]
    assert rows[3]["a"] == "good value, would buy again."
    assert rows[7]["p"] == "très bien café crème"


def test_text_shape_on_the_documented_row(spark):
    cols = text_shape_columns(F.col("review_text"))
    r = frame(spark).where("id = 2").select(*[c.alias(n) for n, c in cols.items()]).first()
    assert (r["word_count"], r["sentence_count"], r["exclamation_count"]) == (4, 2, 4)
    blank = frame(spark).where("id = 4").select(*[c.alias(n) for n, c in cols.items()]).first()
    assert blank["has_text"] == 0 and blank["uppercase_ratio"] == 0.0 and blank["exclamation_count"] == 0


def test_wordlist_score_and_counts(spark):
    cols = wordlist_columns(F.col("review_text"))
    rows = {r["id"]: r for r in frame(spark).select("id", *[c.alias(n) for n, c in cols.items()]).collect()}
    assert rows[2]["word_count"] == 5 and abs(rows[2]["sent_score"] + 0.2) < 1e-12
    assert rows[4]["word_count"] == 0 and rows[4]["sent_score"] == 0.0 and rows[4]["char_count"] is None
    assert rows[5]["word_count"] == 0 and rows[6]["word_count"] == 0


def test_whitespace_pieces_counts_edges(spark):
    df = spark.createDataFrame([("",), (None,), (" a b ",), ("a  b",)], "t string")
    got = [r[0] for r in df.select(whitespace_pieces(F.col("t"))).collect()]
    assert got == [1, 1, 4, 2]


def test_texts_are_cleaned_once_for_all_wordlist_columns(spark):
    # Made-up texts with an address and a link.
    rows = spark.createDataFrame([("So good, mail a@b@shop.com now! See www.shop.com/x",), ("@x.y ok--not bad",), (None,)], "t string")
    made = add_wordlist_columns(rows, "t").select("cleaned_text", "word_count", "sent_pos", "sent_neg", "sent_score")
    assert made._jdf.queryExecution().optimizedPlan().toString().count("https?") == 1
    assert [tuple(r) for r in made.collect()] == [("so good mail now see", 5, 1, 0, 0.2), ("x y ok not bad", 5, 0, 2, -0.4), (None, 0, 0, 0, 0.0)]


def test_words_are_split_and_looked_up_once_for_all_wordlist_columns(spark):
    made = add_wordlist_columns(spark.createDataFrame([("good, good and bad",)], "t string"), "t").drop("t")
    plan = made._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_intersect") == 2 and plan.count("split(") == 1
    assert made.first()[1:] == (4, 17, 4.25, 0, 1, 1, 0.0)


def test_marks_of_any_kind_are_cleaned_alone_and_together(spark):
    # Made-up texts, one for each kind of markup.
    texts = ["See HTTP://x.y/z it", "see WWW.x.y it", "see a@b.c it", "see <B>it", "see www.x.y <i>it a@b.c", "see @ it", "see < it"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0] for r in rows.select(clean_words(F.col("t"))).collect()} == {"see it"}
