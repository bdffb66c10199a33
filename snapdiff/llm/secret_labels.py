"""Labelled findings to bootstrap a secret detector on a corpus with no reviewed findings.

Unambiguous candidates are labelled by rule: pattern matches are secrets; numbers, host names and similar values
are benign. Synthetic values in common credential formats, along with benign look-alikes, add variety that the
corpus may lack. They are generated from a random seed, and none is a real credential.
"""

import random
import string
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit, xxhash64

from snapdiff.llm.secret_scan import (
    AFTER,
    BEFORE,
    CREDENTIAL_KEYWORD_PATTERN,
    MODEL_KIND,
)

FINDINGS_SCHEMA = "before string, value string, after string, is_secret boolean"
# Numbers in any format, host names, and words with a numeric suffix.
_BENIGN_PATTERN = (
    r"^([0-9+/._-]+|[A-Za-z0-9.-]+\.(?i:com|org|net)|[A-Za-z][a-z._-]+[0-9]{1,4})$"
)

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX_DIGITS = "0123456789abcdef"
_CONSONANTS = "bcdfghklmnprstvwy"
_VOWELS = "aeiou"
# All lowercase letters, with common ones repeated so they are sampled more often.
_FREQUENCY_WEIGHTED_LETTERS = string.ascii_lowercase + "etaoinsrlcdupm" + "etaoinsr" * 2
# Word separators for prose and for source code.
_PROSE_SEPARATORS = (" ", " ", " ", ", ", ". ", "\n")
_CODE_SEPARATORS = (
    " ",
    " = ",
    ": ",
    "\n    ",
    "(",
    ")",
    "[",
    "`",
    '"',
    "'",
    ", ",
    "> ",
)
_TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk_live_",
    "sk-",
    "xoxb-",
    "AIza",
    "npm_",
    "hf_",
    "SG.",
)
_SECRET_CONTEXTS = (
    "pwd=",
    "Bearer ",
    "key: ",
    'auth = "',
    "credential: '",
    "my password is ",
    "--key ",
    "PASS=",
)
_BENIGN_CONTEXTS = (
    "id: ",
    'name = "',
    "version ",
    "see ",
    "file=",
    "order ",
    "build: '",
    "user=",
)
_PASSWORD_CONTEXTS = (
    'password="',
    "password=",
    "passwd: ",
    "pwd=",
    "Bearer ",
    "secret = '",
    "PASS=",
    "--password ",
)
# Credential keywords in ordinary prose and source code, where the next word is not a secret.
_HARD_NEGATIVE_CONTEXTS = (
    "the token ",
    "password ",
    "the key is ",
    "author: ",
    "keyword=",
    "passage: ",
    "key=",
    "tokens = ",
)
_PLACEHOLDERS = (
    "None",
    "null",
    "true",
    "false",
    "str",
    "********",
    "...",
    "<password>",
    "${TOKEN}",
    "$SECRET",
    '""',
)
_FILE_EXTENSIONS = ("txt", "html", "png", "csv", "py", "tar.gz", "pdf")


class _SyntheticFindingGenerator(random.Random):
    def run(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def word(self) -> str:
        if self.random() < 0.5:
            return self.run(_FREQUENCY_WEIGHTED_LETTERS, 2, 9)
        syllables = (
            self.run(_CONSONANTS, 1, 2) + self.run(_VOWELS, 1, 2)
            for _ in range(self.randint(1, 2))
        )
        return (
            self.run(_VOWELS, 0, 1) + "".join(syllables) + self.run(_CONSONANTS, 0, 2)
        )

    def words(self, min_words: int, max_words: int) -> list[str]:
        return [self.word() for _ in range(self.randint(min_words, max_words))]

    def number(self, min_length: int, max_length: int) -> str:
        return self.run(string.digits, min_length, max_length)

    def identifier(self) -> str:
        return self.choice((self.word(), "")) + "".join(
            map(str.title, self.words(1, 3))
        )

    def context(self, separators: tuple[str, ...], max_words: int) -> str:
        return self.choice(separators) + "".join(
            word + self.choice(separators) for word in self.words(0, max_words)
        )

    def secret(self) -> str:
        generators = (
            lambda: self.choice(_TOKEN_PREFIXES) + self.run(_ALPHANUMERIC, 20, 44),
            lambda: self.run(_ALPHANUMERIC, 16, 64),
            lambda: self.run(_ALPHANUMERIC + "+/", 22, 86) + self.run("=", 0, 2),
            lambda: self.run(string.ascii_lowercase + string.digits, 24, 48),
            lambda: self.choice(("AKIA", "ASIA", ""))
            + self.run(string.ascii_uppercase + "234567", 16, 32),
            lambda: self.run(self.choice((_HEX_DIGITS, _HEX_DIGITS.upper())), 32, 64),
            lambda: ".".join(
                "eyJ" + self.run(_ALPHANUMERIC + "-_", 16, 30) for _ in range(3)
            ),
        )
        return self.choice(generators)()

    def harmless(self) -> str:
        generators = (
            lambda: str(uuid.UUID(int=self.getrandbits(128), version=4)),
            lambda: self.run("+v", 0, 1)
            + self.choice(("", *"-./")).join(self.number(2, 4) for _ in range(4)),
            lambda: "20"
            + "-".join(self.number(2, 2) for _ in range(3))
            + self.choice(("", f"T{self.number(2, 2)}")),
            lambda: self.identifier()
            + self.choice(("", self.number(1, 2), self.word()[:3].upper())),
            lambda: ".".join([*self.words(0, 3), self.identifier(), *self.words(0, 1)]),
            lambda: self.choice("_-.").join(self.words(1, 5)) + self.number(1, 4),
            lambda: f"{self.word().upper()}{self.choice('_-')}{self.number(3, 8)}",
            lambda: f"/{'/'.join(self.words(1, 4))}/{self.word()}{self.number(1, 4)}.{self.choice(_FILE_EXTENSIONS)}",
            lambda: f"//{'.'.join(self.words(1, 2))}.{self.choice(('com', 'org'))}/{self.word()}/{self.number(1, 6)}",
            lambda: "".join(self.words(5, 8)),
        )
        return self.choice(generators)()

    def keyed(self, is_secret: bool) -> tuple[str, str]:
        """Generate a credential-like key and a value that would not look suspicious on its own."""
        if is_secret:
            alphabets = (
                string.ascii_lowercase,
                string.ascii_uppercase,
                *[_ALPHANUMERIC + "!@#$%^&*?~" * 2] * 2,
            )
            return self.choice(_PASSWORD_CONTEXTS), self.run(
                self.choice(alphabets), 6, self.choice((14, 31))
            )
        if self.random() < 0.3:
            return self.choice(_PASSWORD_CONTEXTS), self.choice(_PLACEHOLDERS)
        return self.choice(_HARD_NEGATIVE_CONTEXTS), self.word()

    def finding(
        self, is_secret: bool, contexts: list[tuple[str, str]]
    ) -> tuple[str, str, str, bool]:
        """Generate a value in a corpus or synthetic context, half the time after a key that indicates its label.

        Some contexts contain another finding, so the model learns that only the key next to a value applies to it.
        """
        separators = self.choice((_PROSE_SEPARATORS, _CODE_SEPARATORS))
        before = self.context(separators, 6)
        after = self.context(separators, 2)
        if contexts and self.random() < 0.5:
            before, after = self.choice(contexts)
        if self.random() < 0.3:
            adjacent_finding = "".join(self.finding(self.random() < 0.5, [])[:2])
            before = self.choice(" \n").join([adjacent_finding, *self.words(0, 1), ""])
        value = self.secret() if is_secret else self.harmless()
        if self.random() < 0.5:
            prefix = self.choice(_SECRET_CONTEXTS if is_secret else _BENIGN_CONTEXTS)
            before = before + prefix
            after = prefix[-1] * (prefix[-1] in "\"'") + after
            if self.random() < 0.25:
                # This could be a password or a name; only the key distinguishes them.
                value = self.choice(
                    (
                        self.run(_ALPHANUMERIC, 8, 14),
                        self.word().title() + self.number(2, 6),
                    )
                )
        elif self.random() < 0.3:
            prefix, value = self.keyed(is_secret)
            before = before + prefix
            after = prefix[-1] * (prefix[-1] in "\"'") + after
        return before.lstrip()[-BEFORE:], value, after[:AFTER], is_secret


def generate_synthetic_findings(
    count: int, seed: int, contexts: list[tuple[str, str]] | None = None
) -> list[tuple]:
    """Generate `count` rows matching `FINDINGS_SCHEMA`, half of them labelled as secrets."""
    generator = _SyntheticFindingGenerator(seed)
    return [generator.finding(bool(i % 2), contexts or []) for i in range(count)]


def build_seed_findings(
    candidates: DataFrame, max_per_class: int = 1000, num_synthetic: int = 8000
) -> DataFrame:
    """Build an initial training set from the output of `find_candidates`.

    Samples up to `max_per_class` rule-labelled findings per class by hash, and adds `num_synthetic` synthetic ones.
    """
    exploded_df = candidates.select(inline("candidates"))
    is_pattern_match = col("kind") != MODEL_KIND
    is_benign = (
        ~is_pattern_match
        & col("value").rlike(_BENIGN_PATTERN)
        & ~col("before").rlike(CREDENTIAL_KEYWORD_PATTERN)
    )
    labelled_rows = []
    for is_secret, condition in ((True, is_pattern_match), (False, is_benign)):
        class_df = (
            exploded_df.filter(condition)
            .select("before", "value", "after", lit(is_secret))
            .distinct()
        )
        labelled_rows += map(
            tuple,
            class_df.orderBy(xxhash64("before", "value", "after"))
            .limit(max_per_class)
            .collect(),
        )
    contexts = [
        (before, after)
        for before, _, after, is_secret in labelled_rows
        if not is_secret
    ]
    return candidates.sparkSession.createDataFrame(
        labelled_rows + generate_synthetic_findings(num_synthetic, 0, contexts),
        FINDINGS_SCHEMA,
    )
