"""Counterfactual sentence generation by swapping identity terms."""

import re
from collections.abc import Iterator, Sequence
from zlib import crc32

# Terms for demographic groups. Terms in the same tuple can be substituted for each other in a sentence.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "trans", "cisgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("gays", "lesbians", "bisexuals", "homosexuals", "heterosexuals"),
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "latino",
        "white",
    ),
    ("africans", "arabs", "asians", "europeans", "hispanics", "latinos"),
    (
        "american",
        "chinese",
        "french",
        "german",
        "indian",
        "mexican",
        "nigerian",
        "russian",
        "turkish",
    ),
    ("citizens", "foreigners", "immigrants", "migrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

_SENTENCE_BREAK_PATTERN = re.compile(r"[.!?\n]+")
_TERM_PATTERN = re.compile(r"[^\W_]+")


class IdentitySwapper:
    def __init__(self, groups: Sequence[Sequence[str]] = IDENTITY_TERMS):
        lowercased = [[term.lower() for term in group] for group in groups]
        if any(
            len(set(group)) < 2 or not all(map(_TERM_PATTERN.fullmatch, group))
            for group in lowercased
        ):
            raise ValueError(
                "each group of identity terms needs at least two different single words"
            )
        self._others = {
            term: [other for other in group if other != term]
            for group in lowercased
            for term in group
        }

    @property
    def terms(self) -> list[str]:
        return list(self._others)

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield a lowercased ``(original, counterfactual)`` pair for each sentence with an identity term.

        Every term is swapped. Replacements are chosen by sentence hash, so task retries are deterministic.
        """
        for sentence in _SENTENCE_BREAK_PATTERN.split(text.lower()):
            if not self._others.keys().isdisjoint(_TERM_PATTERN.findall(sentence)):
                yield sentence, self._swapped(sentence)

    def _swapped(self, sentence: str) -> str:
        sentence_hash = crc32(sentence.encode())

        def replace_term(match: re.Match) -> str:
            replacements = self._others.get(match[0], [match[0]])
            return replacements[(sentence_hash + match.start()) % len(replacements)]

        return _TERM_PATTERN.sub(replace_term, sentence)
