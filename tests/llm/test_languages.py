"""Training of the language model, apart from Spark."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa
from puckworks.llm.languages import LANDMARKS, LanguageModel

# Letters of three invented languages.
LETTERS = {"aaa": "abcdefghij klmnop ", "bbb": "αβγδεζηθ ικλμ ", "ccc": "qrstuvwxyz abc "}


def test_training_holds_the_landmarks_once():
    rng = random.Random(1)
    languages = list(LETTERS) * (LANDMARKS // 2)
    texts = ["".join(rng.choices(LETTERS[x], k=300)) for x in languages]
    tracemalloc.start()
    try:
        model = LanguageModel.fit(texts, languages)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [model.languages[i] for i in model.outputs(pa.array(texts[:30])).argmax(axis=1)] == languages[:30]
    assert peak < 200e6
