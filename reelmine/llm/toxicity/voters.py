"""Lexicon and regex labelling functions (voters). Each votes or abstains, and may be noisy."""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelmine.llm.batches import split_batches
from reelmine.llm.toxicity.terms import STEM_LENGTHS, Terms

_MINED_LEXICONS = 5


@dataclass(frozen=True)
class LexiconVoter:
    """Votes if at least `min_words` words, and at least `min_share` of all words, match `terms`."""

    name: str
    terms: Sequence[str]
    min_words: int = 1
    min_share: float = 0.0
    says_toxic: bool = True


@dataclass(frozen=True)
class PatternVoter:
    """Votes if the RE2 `pattern` matches anywhere in the text."""

    name: str
    pattern: str
    says_toxic: bool = True


Voter = LexiconVoter | PatternVoter

# Common abusive and polite English. Other languages are covered by lexicons mined from labels.
BUILT_IN_VOTERS = (
    LexiconVoter(
        "name calling",
        "idiot idiot* moron moron* imbecile loser jerk clown fool".split(),
    ),
    LexiconVoter(
        "belittling", "stupid dumb pathetic worthless useless brainless".split()
    ),
    LexiconVoter(
        "dehumanising", "scum trash vermin filth disgusting subhuman parasite".split()
    ),
    LexiconVoter("profanity", "fuck fuck* shit shit* asshole bitch bastard".split()),
    LexiconVoter(
        "courtesy", "please thanks thank appreciate kindly".split(), says_toxic=False
    ),
    PatternVoter(
        "personal attack", r"(?i)\byou(?: are|'re) (?:such |just |nothing but )+an? "
    ),
    PatternVoter("threat", r"(?i)\b(?:kill|hurt|beat|destroy) (?:you|yourself)\b"),
    PatternVoter(
        "dismissal", r"(?i)\b(?:shut up|get lost|go to hell|nobody likes you)\b"
    ),
    PatternVoter(
        "masked word",
        r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[*$]{2}|[1!]d[1!i][0o]t)",
    ),
    PatternVoter("shouting", r"(?:[A-Z]{2,}[ ,.!?]+){3}[A-Z]{2,}!"),
)


def build_mined_voters(terms: Sequence[str]) -> list[LexiconVoter]:
    """Build voters from a mined lexicon: one per hash bucket, plus two for match count and density.

    A word and its stems hash to the same bucket, so the buckets make errors on different texts.
    """
    buckets = [[] for _ in range(_MINED_LEXICONS)]
    for term in terms:
        buckets[zlib.crc32(term[: STEM_LENGTHS[0]].encode()) % len(buckets)].append(
            term
        )
    voters = [
        *(
            LexiconVoter(f"mined {number}", bucket)
            for number, bucket in enumerate(buckets, 1)
        ),
        LexiconVoter("mined, repeatedly", terms, min_words=2),
        LexiconVoter("mined, densely", terms, min_share=0.005),
    ]
    return [voter for voter in voters if voter.terms]


def apply_voters(texts: DataFrame, voters: Sequence[Voter]) -> DataFrame:
    """Return `doc_id` and a `votes` bitmask for each row, with bit i set if voter i votes."""
    return texts.mapInArrow(
        partial(_compute_vote_masks, voters), "doc_id bigint, votes bigint"
    )


def _compute_vote_masks(
    voters: Sequence[Voter], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    term_masks: dict[str, int] = {}
    for bit, voter in enumerate(voters):
        for term in voter.terms if isinstance(voter, LexiconVoter) else ():
            term_masks[term] = term_masks.get(term, 0) | 1 << bit
    vocabulary = pa.array(term_masks, pa.string())
    masks = np.array([*term_masks.values(), 0])

    for batch in split_batches(batches, "text"):
        terms = Terms.of(batch["text"])
        word_masks = np.bitwise_or.reduce(masks[terms.lookup(vocabulary)])[
            terms.words.codes
        ]
        rows = terms.words.rows[word_masks > 0]
        word_masks = word_masks[word_masks > 0]
        votes = np.zeros(len(batch), np.int64)
        for bit, voter in enumerate(voters):
            if isinstance(voter, LexiconVoter):
                hits = np.bincount(rows, word_masks >> bit & 1, len(batch))
                has_vote = hits >= np.maximum(
                    voter.min_words, voter.min_share * terms.words.per_row
                )
            else:
                has_vote = np.array(
                    pc.match_substring_regex(batch["text"], voter.pattern)
                )
            votes[has_vote] |= 1 << bit
        yield pa.record_batch({"doc_id": batch["doc_id"], "votes": votes})
