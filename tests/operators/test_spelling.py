import random
from itertools import combinations

from lodgemart.operators.spelling import find_one_edit_pairs
from tests.support.compare import assert_rows


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            substitution_cost = prev_costs[column] + (left_char != right_char)
            costs.append(
                min(substitution_cost, prev_costs[column + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


def find_pairs(spark, texts):
    return find_one_edit_pairs(
        spark.createDataFrame([(text,) for text in texts], "name string"), "name"
    )


def test_one_edit_pairs_match_brute_force(spark):
    rng = random.Random(1)
    texts = sorted(
        {"".join(rng.choices("aaé～😀", k=rng.randint(1, 6))) for _ in range(400)}
    )
    expected = [pair for pair in combinations(texts, 2) if edit_distance(*pair) == 1]
    assert_rows(find_pairs(spark, texts), expected)


def test_detects_single_edit_at_any_position_in_long_text(spark):
    text = "".join(random.Random(2).choices("abcdefgh", k=1200))
    one_edit_variants = [
        text[1:],
        text + "z",
        text[:700] + "z" + text[701:],
        text[:1100] + "z" + text[1100:],
    ]
    two_edit_variant = "z" + text + "y"
    assert_rows(
        find_pairs(spark, [text, two_edit_variant, *one_edit_variants]),
        [sorted((text, variant)) for variant in one_edit_variants],
    )
