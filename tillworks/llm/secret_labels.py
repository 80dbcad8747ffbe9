"""Weakly labelled training data for bootstrapping a secret scanner on a corpus with no reviewed findings.

The base rules label candidates found in the corpus. Synthetic keys in publicly documented formats, together with
hard negatives, cover the cases the rules miss. All generated values are random and are not real credentials.
"""

import random
import re
import string
import uuid
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.documents import with_kernel_results
from tillworks.llm.secret_scan import (
    MIN_CANDIDATE_LENGTH,
    Candidates,
    extract_context,
    find_rule_matches,
)
from tillworks.sources.local import create_local_dataframe

_FINDING_SCHEMA = "before string, candidate string, after string, is_secret boolean"
_BASE62 = string.ascii_letters + string.digits

# Common credential formats: prefix, alphabet, and the minimum and maximum length of the random part.
_KEY_FORMATS = (
    ("ghp_", _BASE62, 36, 36),
    ("glpat-", _BASE62 + "_-", 20, 20),
    ("sk_live_", _BASE62, 24, 32),
    ("xoxb-", _BASE62 + "-", 30, 48),
    ("AIza", _BASE62 + "_-", 35, 35),
    ("ASIA", string.ascii_uppercase + string.digits, 16, 16),
    ("eyJ", _BASE62 + "_-.", 40, 120),
    ("", _BASE62 + "+/", 32, 64),
    ("", _BASE62, 20, 48),
    ("", "0123456789ABCDEF", 32, 64),
    ("", "0123456789abcdef", 32, 64),
)

# Delimiters that commonly surround a value in prose, config files and code.
_CONTEXT_DELIMITERS = (
    (" ", " "),
    (" ", ". "),
    ("\n", "\n"),
    (' = "', '"\n'),
    (": ", "\n"),
    ("('", "') "),
    ('": "', '", '),
    (" key is ", " "),
    ("\nAuthorization: Bearer ", "\n"),
)

# Vocabulary for generating non-secret identifiers, paths and context.
_WORDS = (
    "access account application buffer cache client configuration connection default document example factory file "
    "for get handler image index international library manager message network of page request response server "
    "service session settings source static the update user value version window with"
).split()

_CHARACTER_CLASS_TRANSITIONS = re.compile(r"[0-9](?=[A-Za-z])|[a-z](?=[A-Z])")


def _generate_key(rng: random.Random) -> str:
    prefix, alphabet, min_length, max_length = rng.choice(_KEY_FORMATS)
    return prefix + "".join(
        rng.choices(alphabet, k=rng.randint(min_length, max_length))
    )


def _generate_hard_negative(rng: random.Random) -> str:
    words = rng.choices(_WORDS, k=rng.randint(3, 7))
    numbers = [str(rng.randrange(10_000)) for _ in range(5)]
    random_word = "".join(
        rng.choices(string.ascii_lowercase, k=rng.randint(MIN_CANDIDATE_LENGTH, 28))
    )
    variants = (
        random_word,
        random_word.title(),
        rng.choice(["_", "-", "/", ".", ""]).join(words),
        "".join(map(str.title, words)) + rng.choice(["", numbers[0]]),
        f"//www.{words[0]}.org/{numbers[0]}/{'-'.join(words[1:])}.html",
        rng.choice("-./").join(numbers),
        "".join(rng.choices(string.digits, k=rng.randint(MIN_CANDIDATE_LENGTH, 20))),
        f"{words[0]}{words[1]}.{words[2]}.{numbers[0][:2]}",
        str(uuid.UUID(int=rng.getrandbits(128), version=4)),
        rng.choice("=-_xX0") * rng.randint(MIN_CANDIDATE_LENGTH, 70),
    )
    return rng.choice(variants).upper() if rng.random() < 0.15 else rng.choice(variants)


def _generate_filler_text(rng: random.Random) -> str:
    """Generate a few random words, occasionally mixed with numbers, punctuation and non-ASCII letters."""
    words = rng.choices(_WORDS, k=rng.randint(0, 4))
    noise = [
        str(rng.getrandbits(rng.randint(4, 40))),
        "é",
        rng.choice(string.punctuation) * rng.randint(1, 3),
    ]
    return " ".join(
        rng.choice([word, word, word[: rng.randint(0, 5)] + rng.choice(noise)])
        for word in words
    )


def generate_synthetic_findings(
    count: int, seed: int = 0
) -> list[tuple[str, str, str, bool]]:
    """Generate ``count`` findings, alternating hard negatives and keys, with context independent of the label."""
    rng, findings = random.Random(seed), []
    for i in range(count):
        opening, closing = rng.choice(_CONTEXT_DELIMITERS)
        apply_case = rng.choice([str.lower, str.lower, str.title, str.upper])
        before = apply_case(_generate_filler_text(rng))
        after = apply_case(_generate_filler_text(rng))
        value = _generate_key(rng) if i % 2 else _generate_hard_negative(rng)
        findings.append(
            (before and before + opening, value, after and closing + after, bool(i % 2))
        )
    return findings


def _label_by_rules(texts: pa.Array, seed: int) -> dict[str, list]:
    """Label candidates that match a rule as secrets, and plain-looking ones as non-secrets. Skip the rest.

    A candidate looks plain if it has fewer than two character class transitions. Some contexts are reused with both
    a synthetic key and a hard negative, so that the model cannot predict the label from context alone.
    """
    match_ends = {
        (text_idx, finding.end) for text_idx, finding in find_rule_matches(texts)
    }
    candidates = Candidates.find(texts)
    findings = [[] for _ in range(len(texts))]
    contents = texts.to_pylist()
    for text_idx, start, end in zip(
        candidates.texts.tolist(), candidates.starts.tolist(), candidates.ends.tolist()
    ):
        before, candidate, after = extract_context(contents[text_idx], start, end)
        if (text_idx, end) in match_ends or len(
            _CHARACTER_CLASS_TRANSITIONS.findall(candidate)
        ) < 2:
            findings[text_idx].append(
                (before, candidate, after, (text_idx, end) in match_ends)
            )
        rng = random.Random(f"{seed} {before} {after}")
        if (text_idx, end) not in match_ends and rng.random() < 0.5:
            findings[text_idx] += [
                (before, _generate_key(rng), after, True),
                (before, _generate_hard_negative(rng), after, False),
            ]
    return {"findings": findings}


def build_weakly_labelled_findings(
    docs: DataFrame, generated: int = 6_000, seed: int = 0
) -> DataFrame:
    """Build the input for ``train_scanner``: findings from every document plus ``generated`` synthetic ones."""
    texts = docs.select("text")
    labelled_df = with_kernel_results(
        texts,
        partial(_label_by_rules, seed=seed),
        f"findings array<struct<{_FINDING_SCHEMA}>>",
    )
    synthetic_df = create_local_dataframe(
        docs.sparkSession, generate_synthetic_findings(generated, seed), _FINDING_SCHEMA
    )
    return labelled_df.select(F.inline("findings")).union(synthetic_df)
