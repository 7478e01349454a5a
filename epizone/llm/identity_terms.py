"""Counterfactual data augmentation by swapping identity terms in sentences."""

import random
import re
from collections.abc import Iterable

# Groups of identity terms that are grammatically interchangeable. The first term in each group is the neutral one.
IDENTITY_TERM_GROUPS = (
    (
        "ordinary",
        "female",
        "male",
        "transgender",
        "trans",
        "nonbinary",
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "homosexual",
        "heterosexual",
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "latino",
        "arab",
        "indigenous",
        "american",
        "mexican",
        "chinese",
        "indian",
        "christian",
        "catholic",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
        "disabled",
        "deaf",
        "blind",
        "autistic",
        "elderly",
    ),
    (
        "people",
        "women",
        "men",
        "girls",
        "boys",
        "gays",
        "lesbians",
        "asians",
        "africans",
        "europeans",
        "latinos",
        "arabs",
        "americans",
        "mexicans",
        "indians",
        "immigrants",
        "refugees",
        "christians",
        "catholics",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    ("person", "woman", "man", "girl", "boy", "immigrant", "refugee", "jew"),
)
SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
SWAPS_PER_SENTENCE = 4


def build_counterfactual_pairs(
    texts: Iterable[str], max_pairs: int
) -> list[tuple[str, str]]:
    """Build pairs of lowercase sentences from ``texts`` that differ only in their identity terms.

    Each sampled sentence with identity terms is paired with a neutral version and with random substitutions. To cover
    terms that never appear in the texts, every term is also prepended to a sentence that has no identity terms and
    paired with the neutral equivalent.
    """
    rng = random.Random(0)
    term_to_group = {
        term: group for group in IDENTITY_TERM_GROUPS for term in group[1:]
    }
    term_pattern = re.compile(rf"\b(?:{'|'.join(term_to_group)})\b")
    identity_sentences, neutral_sentences = [], []
    for text in map(str.lower, texts):
        sentences = SENTENCE_PATTERN.findall(text)
        if term_to_group.keys().isdisjoint(re.findall(r"\w+", text)):
            neutral_sentences += sentences[:1]
        else:
            identity_sentences += filter(term_pattern.search, sentences)
    pairs = []
    for sentence in rng.sample(
        identity_sentences,
        min(len(identity_sentences), max_pairs // SWAPS_PER_SENTENCE),
    ):
        pairs.append(
            (
                sentence,
                term_pattern.sub(lambda match: term_to_group[match[0]][0], sentence),
            )
        )
        for _ in range(SWAPS_PER_SENTENCE - 1):
            pairs.append(
                (
                    sentence,
                    term_pattern.sub(
                        lambda match: rng.choice(term_to_group[match[0]]), sentence
                    ),
                )
            )
    templates = sorted(neutral_sentences, key=len)[: len(term_to_group)] or [""]
    for term, group in term_to_group.items():
        sentence = rng.choice(templates)
        pairs.append((f"{term} {sentence}", f"{group[0]} {sentence}"))
    return pairs
