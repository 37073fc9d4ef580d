"""Lexicon sentiment on made-up reviews."""

from helpwise.operators import sentiment

TEXTS = ["This is good", "this is GOOD!!", "not good at all", "very good but bad", "nothing known here", "", None, "good good bad", "This is good"]
ENTRIES = [("Good", 2.0, "valence"), ("good", 1.0, "valence"), ("bad", -2.5, "valence"), ("very", 0.3, "booster"), ("not", -0.7, "negation"),
           ("but", 0.5, "contrast"), ("odd", None, "valence")]


def scores(spark, lexicon):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "n int, text string")
    rows = sentiment.score_sentiment(df, "text", lexicon).orderBy("n").collect()
    return [tuple(round(r[c], 12) for c in ("compound", "pos", "neu", "neg")) for r in rows]


def test_a_lexicon_too_large_to_inline_scores_the_same(spark):
    small = spark.createDataFrame(ENTRIES, "token string, valence double, kind string")
    more = spark.range(120_000).selectExpr("concat('unused', id) token", "1D valence", "'valence' kind")
    inline = scores(spark, small)
    assert scores(spark, small.unionByName(more)) == inline
    good = 2 / (4 + 15) ** 0.5
    assert abs(inline[0][0] - good) < 1e-9 and inline[0] == inline[8]
    assert abs(inline[2][0] + 1.4 / (1.4 ** 2 + 15) ** 0.5) < 1e-9
    assert inline[1][0] > inline[0][0] > 0 > inline[3][0]
    assert inline[4] == (0, 0, 1, 0) and inline[5] == inline[6] == (0, 0, 1, 0)
