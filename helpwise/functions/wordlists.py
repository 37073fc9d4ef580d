"""Fixed word lists used by the word-list sentiment features.

These lists are part of the feature definition: changing them changes
`sent_pos`, `sent_neg` and `sent_score`.
"""

# Positive words counted by the word-list sentiment (24 words).
POSITIVE_WORDS = (
    "good great excellent amazing awesome love loved like liked fantastic perfect best "
    "wonderful happy satisfied recommend enjoy enjoyed nice positive superb brilliant thumbs up"
).split()

# Negative words counted by the word-list sentiment (23 words).
NEGATIVE_WORDS = (
    "bad terrible awful hate hated dislike disliked worst poor boring disappointed disappointing "
    "broken waste refund return negative bug issue problem not no never"
).split()
