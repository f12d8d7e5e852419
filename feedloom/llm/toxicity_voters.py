"""Heuristic labeling functions that each label a text as toxic or non-toxic, or abstain."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedloom.llm.lexicons import Lexicons, Terms, has_frequent_hits, words_to_terms
from feedloom.llm.words import sanitize_utf8

# Common English abusive words by category. Terms in other languages are mined from labeled texts.
_ABUSIVE_WORDS = {
    "insults": (
        "buffoon clown clowns coward creep cretin dimwit dumbass fool fools freak idiot idiots"
        " imbecile jackass jerk liar loser losers lowlife moron morons scum scumbag twit"
    ),
    "contempt": (
        "brainless despicable disgusting dumb filth garbage idiotic ignorant moronic pathetic"
        " repulsive revolting stupid trash ugly useless vermin vile worthless"
    ),
    "profanity": (
        "asshole bastard bitch bullshit crap damn dickhead fuck fucked fucker fucking piss prick"
        " shit shitty wanker"
    ),
}
_POLITE_WORDS = (
    "apologies appreciate grateful kindly please regards thank thanks welcome"
)

# Regular expressions for hostile phrases, in RE2 syntax.
_PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such an?|nothing but|piece of|waste of|son of a)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|drop dead|go to hell|screw you|nobody likes you)\b",
    "threat": r"(?i)\b(?:kill|hurt|destroy|strangle|hate) (?:you|yourself)\b|\bhope you die\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]+(?:c?k|ing)|sh[*#@!1]+t|b[*#@!1]+t?ch|a[$]{2}hole)",
}

# The label each labeling function emits when it fires: 1 for toxic, 0 for non-toxic.
LABELING_POLARITIES = {
    **dict.fromkeys([*_ABUSIVE_WORDS, "mined_words", "mined_stems"], 1),
    **dict.fromkeys(
        ["much_abuse", "many_mined_words", "many_mined_stems", *_PATTERNS], 1
    ),
    **dict.fromkeys(["courteous", "passing_mention", "nothing_found"], 0),
}


def get_abusive_terms() -> np.ndarray:
    """Return the lexicon terms for all built-in abusive words."""
    return words_to_terms(_ABUSIVE_WORDS.values())


class LabelingFunctions:
    """The labeling functions in ``LABELING_POLARITIES``, using terms mined from labeled texts."""

    def __init__(self, mined_words: np.ndarray, mined_stems: np.ndarray) -> None:
        fixed_lexicons = [
            words_to_terms([words])
            for words in (*_ABUSIVE_WORDS.values(), _POLITE_WORDS)
        ]
        self._lexicons = Lexicons([*fixed_lexicons, mined_words, mined_stems])

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix indicating which labeling functions fire for each text."""
        terms = Terms.of(texts)
        *abuse_hits, polite_hits, word_hits, stem_hits = self._lexicons.find(terms)[0].T
        word_counts = terms.words.lengths
        strings = sanitize_utf8(texts)
        matches = {
            name: pc.match_substring_regex(strings, pattern).to_numpy(
                zero_copy_only=False
            )
            for name, pattern in _PATTERNS.items()
        }
        max_hits = np.max([sum(abuse_hits), word_hits, stem_hits], 0)
        is_hostile = np.any([*matches.values()], 0)
        fired = {
            **{name: hits > 0 for name, hits in zip(_ABUSIVE_WORDS, abuse_hits)},
            **matches,
            "mined_words": word_hits > 0,
            "mined_stems": stem_hits > 0,
            "much_abuse": has_frequent_hits(sum(abuse_hits), word_counts),
            "many_mined_words": has_frequent_hits(word_hits, word_counts),
            "many_mined_stems": has_frequent_hits(stem_hits, word_counts),
            "courteous": polite_hits > max_hits,
            "passing_mention": (max_hits > 0)
            & ~has_frequent_hits(max_hits, word_counts)
            & ~is_hostile,
            "nothing_found": (max_hits == 0) & ~is_hostile,
        }
        return np.column_stack([fired[name] for name in LABELING_POLARITIES])
