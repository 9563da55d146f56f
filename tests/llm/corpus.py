"""Small corpora for the tests. All texts are made up."""

from __future__ import annotations

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts(n: int = 60, words: int = 80, seed: int = 3) -> list[str | None]:
    """Random texts with exact copies, near copies, shared passages, repeats inside a text and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in "bcdfgklmé" for b in ("an", "or", "eli", "ust", "ö", "it")]
    fresh = lambda k: [rng.choice(vocabulary) for _ in range(k)]
    passage, texts = fresh(30), []
    for i in range(n):
        words_ = fresh(rng.randint(3, words))
        if i % 4 == 1:
            words_ = words_[:10] + passage + words_[10:]
        if i % 9 == 2:
            words_ = words_ + words_
        if i % 5 == 3 and texts:
            words_ = (texts[rng.randrange(len(texts))] or "x").split()
            if i % 2 and len(words_) > 20:
                words_[len(words_) // 2] = "edited"
        texts.append((" " if i % 3 else "\n").join(words_))
    return [*texts, None, "", "  \t\n ", "one", "a" * 5000, "nul\x00 in text   and wide space", passage and " ".join(passage)]


def documents(spark, texts=None, columns=COLUMNS):
    texts = made_up_texts() if texts is None else texts
    return spark.createDataFrame([(7 * i, t, "en", None, None) for i, t in enumerate(texts)], columns)
