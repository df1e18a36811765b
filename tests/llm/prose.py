"""Synthetic text helpers for tests."""

from __future__ import annotations

import random
import re
import string


def generate_text(
    n_words: int, seed: object, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate random words of three to seven letters, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
