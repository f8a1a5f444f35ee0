import math

import pytest

from lodgemart.llm.mixing import mix_sources
from lodgemart.llm.repeats import remove_repeats
from lodgemart.llm.search import top_inner_products
from lodgemart.llm.simhash import simhash_groups, with_fingerprints


@pytest.mark.parametrize(
    ("operator", "settings"),
    [
        (mix_sources, {"weights": []}),
        (mix_sources, {"weights": {"web": 0}}),
        (mix_sources, {"weights": {"web": 1, "books": -1}}),
        (mix_sources, {"weights": [1], "budget": math.nan}),
        (mix_sources, {"weights": [1], "max_passes": -1}),
        (remove_repeats, {"length": 0}),
        (remove_repeats, {"shard_phrases": 0}),
        (simhash_groups, {"radius": -1}),
        (simhash_groups, {"tile": 0}),
        (with_fingerprints, {"shingle": 0}),
        (top_inner_products, {"queries": None, "k": 0}),
    ],
)
def test_rejects_invalid_settings_before_reading_input(operator, settings):
    with pytest.raises(ValueError, match="must"):
        operator(None, **settings)
