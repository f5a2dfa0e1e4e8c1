"""Synthetic labelled examples for the secret tagger.

Real secrets cannot be collected for training, so random strings in common credential formats are inserted into
corpus passages, along with benign values as hard negatives. None of the generated values is a real credential.
"""

import re
import string
from collections.abc import Sequence
from random import Random
from typing import NamedTuple

_ALPHANUMERIC = string.ascii_letters + string.digits

# In the templates below, <kind:n> or <kind:n-m> expands to that many random characters, and <word> to a random word.
_ALPHABETS = {
    "digit": string.digits,
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "lower": string.ascii_lowercase + string.digits,
    "upper": string.ascii_uppercase + string.digits,
    "alnum": _ALPHANUMERIC,
    "base64": _ALPHANUMERIC + "+/",
    "url64": _ALPHANUMERIC + "_-",
}
_PLACEHOLDER = re.compile(r"<(?:(\w+):(\d+)(?:-(\d+))?|(word|Word|WORD))>")

# Credentials identifiable by format alone, regardless of context.
_OBVIOUS_SECRET_TEMPLATES = (
    "AKIA<upper:16>",
    "ASIA<upper:16>",
    "ghp_<alnum:36>",
    "glpat-<alnum:20>",
    "sk-<alnum:32-48>",
    "sk_live_<alnum:24>",
    "xoxb-<digit:11-13>-<digit:11-13>-<alnum:24>",
    "AIza<url64:34><alnum:1>",
    "eyJ<alnum:17-33>.eyJ<url64:30-70>.<url64:42><alnum:1>",
    "<alnum:1><base64:30-62><alnum:1>",
    "<alnum:24-48>",
    "<hex:32-64>",
    "<HEX:32-64>",
)

# Values identifiable as secrets only from their context.
_GENERIC_SECRET_TEMPLATES = (
    "<alnum:8-20>",
    "<lower:10-32>",
    "<upper:12-24>",
    "<word><digit:1-4>",
    "<Word><Word><digit:1-4>",
    "<Word><digit:2>!<alnum:3-6>",
    "<hex:8>-<hex:4>-<hex:4>-<hex:4>-<hex:12>",
)

_BENIGN_VALUE_TEMPLATES = (
    "<word>",
    "<Word><Word><Word>",
    "<word><Word><Word><Word>",
    "<WORD>_<WORD>",
    "<WORD><WORD><WORD><WORD>",
    "<word><word><word><word>",
    "<word><digit:1-3>",
    "<word>_<word>",
    "<digit:1-6>",
    "<digit:10-19>",
    "<digit:1-3>.<digit:1-3>.<digit:1-3>.<digit:1-3>",
    "+<digit:1> (<digit:3>) <digit:3>-<digit:4>",
    "<digit:4>-<digit:2>-<digit:2>T<digit:2>:<digit:2>:<digit:2>Z",
    "v<digit:1>.<digit:1-2>.<digit:1-2>",
    "<Word>-<digit:1>.<digit:1>",
    "#<hex:6>",
    "<hex:8>-<hex:4>-<hex:4>-<hex:4>-<hex:12>",
    "<word>.<digit:1-3>@<word><digit:0-1>.example.com",
    "https://<word>.example.org/<word>/<digit:3-5>.html",
    "/<word>/<word>/<word>_<word>.py",
)

_SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "pass",
    "passphrase",
    "db_password",
    "secret",
    "client_secret",
    "secret_key",
    "token",
    "auth_token",
    "access_token",
    "api_key",
    "apikey",
    "access_key",
    "private_key",
    "credentials",
)
_BENIGN_NAMES = (
    "name",
    "user",
    "username",
    "host",
    "port",
    "path",
    "id",
    "request_id",
    "version",
    "mode",
    "license",
    "sort_key",
    "token_count",
    "password_length",
    "<word>",
    "<word>_<word>",
)

_ASSIGNMENT_TEMPLATES = (
    "{name} = {value}",
    '{name} = "{value}"',
    "{name}={value}",
    "{name}='{value}'",
    "{name}: {value}",
    '"{name}": "{value}",',
    "export {name}={value}",
    "{name} => '{value}'",
    "?{name}={value}&<word>=<digit:1>",
)
_SECRET_MENTION_TEMPLATES = (
    "Authorization: Bearer {value}",
    "<word>://<word>:{value}@<word>.example.net",
    "--{name} {value}",
    "the {name} is {value}",
)
_BENIGN_MENTION_TEMPLATES = (
    "the {name} is <word>",
    "a {name} <word> <word>",
    "{name}, <word>",
    "{name}. <Word>",
)

_FALLBACK_WORDS = "the of and to in is that for with report server value number request change please between".split()


class Example(NamedTuple):
    """A text and the code point ranges of its secrets."""

    text: str
    spans: Sequence[tuple[int, int]]


def generate_secret_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` short prose and config-style examples from secret-free ``passages``."""
    generator = _ExampleGenerator(passages, Random(seed))
    return [generator.example() for _ in range(count)]


class _ExampleGenerator:
    def __init__(self, passages: Sequence[str], rng: Random):
        self._random = rng
        self._prose = re.findall(r"\S+\s", " ".join([*passages, *_FALLBACK_WORDS, ""]))
        self._words = [
            word.lower()
            for word in map(str.strip, self._prose)
            if word.isascii() and word.isalpha()
        ]

    def example(self) -> Example:
        rng = self._random
        text, spans = "", []
        max_words = rng.choice((0, 4, 20))
        for _ in range(rng.randint(1, 3)):
            text += self._some_prose(max_words)
            is_secret = rng.random() < 0.45
            context_template, name, value = (
                self._secret() if is_secret else self._look_alike()
            )
            name = rng.choice((str.lower, str.lower, str.upper, str.title))(
                self._fill(name)
            )
            prefix, placeholder, suffix = (
                self._fill(context_template)
                .replace("{name}", name)
                .partition("{value}")
            )
            value = self._fill(value) if placeholder else ""
            if is_secret:
                spans.append((len(text + prefix), len(text + prefix + value)))
            text += (
                prefix
                + value
                + suffix
                + (
                    rng.choice((" ", " ", ". ", ", ", "! ", "\n"))
                    if max_words
                    else "\n"
                )
            )
        return Example(text + self._some_prose(max_words), spans)

    def _secret(self) -> tuple[str, str, str]:
        choose = self._random.choice
        context_templates, value_templates = choose(
            [
                (["{value}"], _OBVIOUS_SECRET_TEMPLATES),
                (
                    _ASSIGNMENT_TEMPLATES + _SECRET_MENTION_TEMPLATES,
                    _OBVIOUS_SECRET_TEMPLATES,
                ),
                (
                    _ASSIGNMENT_TEMPLATES + _SECRET_MENTION_TEMPLATES,
                    _GENERIC_SECRET_TEMPLATES,
                ),
            ]
        )
        return choose(context_templates), choose(_SECRET_NAMES), choose(value_templates)

    def _look_alike(self) -> tuple[str, str, str]:
        choose = self._random.choice
        context_templates, names = choose(
            [
                (["{value}"], _BENIGN_NAMES),
                (_ASSIGNMENT_TEMPLATES, _BENIGN_NAMES),
                (_BENIGN_MENTION_TEMPLATES, _SECRET_NAMES),
            ]
        )
        return choose(context_templates), choose(names), choose(_BENIGN_VALUE_TEMPLATES)

    def _some_prose(self, max_words: int) -> str:
        start = self._random.randrange(len(self._prose))
        return "".join(self._prose[start : start + self._random.randint(0, max_words)])

    def _fill(self, template: str) -> str:
        return _PLACEHOLDER.sub(self._draw, template)

    def _draw(self, placeholder: re.Match) -> str:
        alphabet, min_length, max_length, case = placeholder.groups()
        if case:
            return {"word": str.lower, "Word": str.title, "WORD": str.upper}[case](
                self._random.choice(self._words)
            )
        length = self._random.randint(int(min_length), int(max_length or min_length))
        return "".join(self._random.choices(_ALPHABETS[alphabet], k=length))
