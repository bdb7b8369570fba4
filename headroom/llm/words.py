"""Fast splitting of texts into words, on their UTF-8 bytes."""

from __future__ import annotations

# A-Z become a-z; every other ASCII byte but digits and a-z separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all letters beyond ASCII; A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def spaced_words(text: str | None) -> list[bytes]:
    """What stands between ASCII white space; A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()
