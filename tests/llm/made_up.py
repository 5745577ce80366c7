"""Made-up prose for tests."""

from __future__ import annotations

import random

VOICES = {
    "en": "the river runs past old houses and people walk along it every morning before work starts again".split(),
    "de": "der Fluss fließt an alten Häusern vorbei und die Leute gehen jeden Morgen vor der Arbeit dort spazieren".split(),
}


def prose(seed: int, words: int = 150, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(VOICES[lang]) + rng.choice(["", "", "s", "ing", ",", "."]) for _ in range(words))
