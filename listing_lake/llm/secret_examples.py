"""Synthetic labelled findings to bootstrap a secret scanner until reviewed findings are available.

Real secrets can't be shipped, so every value here is randomly generated and is not a working
credential. Each is embedded in a line typical of its type and surrounded by dictionary words.
"""

import random
import string
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_HEX = "0123456789abcdef"
_LETTERS_AND_DIGITS = string.ascii_letters + string.digits
_BASE64 = _LETTERS_AND_DIGITS + "+/"
_URL_SAFE = _LETTERS_AND_DIGITS + "-_"
_PRIVATE_KEY_TEMPLATE = "-----BEGIN RSA PRIVATE KEY-----\n|-----END"

_PASSWORD_NAMES = "password db_password PASSWORD passwd pwd".split()
_KEY_NAMES = "secret client_secret token authToken ACCESS_TOKEN api_key apiKey SECRET_KEY".split()
_SECRET_NAMES = _PASSWORD_NAMES + _KEY_NAMES
_NON_SECRET_NAMES = (
    "commit revision sha256 md5 checksum etag integrity request_id uuid orderId cache_key "
    "public_key primary_key image build"
).split()
_ASSIGNMENT_TEMPLATES = (
    "{}=|",
    '{} = "|"',
    "{}: |",
    '"{}": "|",',
    "export {}='|'",
    "{} => '|'",
)
_PLACEHOLDERS = (
    "your_{}_here <{}> ${{{}}} {{{{{}}}}} os.environ[{}] example_{} dummy-{}-1234 changeme "
    "xxxxxxxxxxxxxxxx ********"
).split()
_PLAIN_PATHS = (
    "",
    "",
    "src/main.py",
    "forum/thread.html",
    "notes.txt",
    "lib/client.js",
)
_SETTINGS_PATHS = (".env", "config/settings.yml", "deploy/prod.sh")
_SAMPLE_PATHS = (
    "tests/test_login.py",
    "docs/setup.md",
    "README.md",
    "examples/demo.js",
)


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Sequence[str], count: int = 4_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` findings for ``train_scanner``, about half of them labelled as secrets."""
    generator = _FindingGenerator(random.Random(seed), dictionary)
    return spark.createDataFrame(
        pa.Table.from_pylist([generator.finding() for _ in range(count)])
    )


class _FindingGenerator:
    """Generates findings from (value, template) pairs, where ``|`` marks the value's position."""

    def __init__(self, rng: random.Random, dictionary: Sequence[str]):
        self._chance = rng
        self._pick = rng.choice
        self._dictionary = dictionary

    def finding(self) -> dict:
        positives: list[Callable[[], tuple[str, str]]] = [
            lambda: (self._random_value(), self._assigned(_SECRET_NAMES)),
            lambda: (self._random_value(), self._assigned(_SECRET_NAMES)),
            lambda: (self._password(), self._assigned(_PASSWORD_NAMES)),
            lambda: (
                self._service_key(),
                self._pick(["|", self._assigned(self._words(1))]),
            ),
            lambda: (
                self._random_value(),
                self._pick(["Authorization: Bearer |", "token is |"]),
            ),
            lambda: (
                self._password(),
                "postgres://{}:|@{}.net/".format(*self._words(2)),
            ),
            lambda: (self._key_body(), _PRIVATE_KEY_TEMPLATE),
        ]
        negatives: list[Callable[[], tuple[str, str]]] = [
            lambda: (self._random_value(), self._assigned(_NON_SECRET_NAMES)),
            lambda: (
                self._random_value(),
                self._pick(["|", "commit |", "https://cdn.net/|.png"]),
            ),
            lambda: (self._placeholder(), self._assigned(_SECRET_NAMES)),
            lambda: (self._placeholder(), "mysql://{}:|@{}/".format(*self._words(2))),
            lambda: (self._identifier(), self._pick(["|", self._assigned(_KEY_NAMES)])),
            lambda: (
                self._run(string.digits, 16, 20),
                self._pick(["|", "card |", "token |"]),
            ),
            lambda: ("/".join([*self._words(3), self._run(string.digits, 1, 6)]), "|"),
            lambda: (self._run(_BASE64, 64, 400), "data:image/png;base64,|"),
            lambda: (
                " ".join(self._words(4)),
                self._pick([_PRIVATE_KEY_TEMPLATE, '"key": "|"', "token='|'"]),
            ),
        ]
        is_secret = self._chance.random() < 0.5
        candidate, template = self._pick(positives if is_secret else negatives)()
        before, after = template.split("|")
        likely_paths = _SETTINGS_PATHS if is_secret else _SAMPLE_PATHS
        return {
            "candidate": candidate,
            "before": self._prose() + self._pick(" \n") + before,
            "after": after + self._pick(" \n") + self._prose(),
            "path": self._pick(
                _PLAIN_PATHS * 3 + _SETTINGS_PATHS + _SAMPLE_PATHS + likely_paths
            ),
            "is_secret": is_secret,
        }

    def _run(self, alphabet: str, min_len: int, max_len: int) -> str:
        return "".join(
            self._chance.choices(alphabet, k=self._chance.randint(min_len, max_len))
        )

    def _words(self, count: int) -> list[str]:
        return self._chance.choices(self._dictionary, k=count)

    def _prose(self) -> str:
        return " ".join(self._words(self._chance.randint(0, 8)))

    def _assigned(self, names: Sequence[str]) -> str:
        return self._pick(_ASSIGNMENT_TEMPLATES).format(self._pick(names))

    def _random_value(self) -> str:
        if self._chance.random() < 0.1:
            return "-".join(
                self._run(_HEX, length, length) for length in (8, 4, 4, 4, 12)
            )
        return self._run(self._pick([_HEX, _HEX, _LETTERS_AND_DIGITS, _BASE64]), 16, 64)

    def _password(self) -> str:
        if self._chance.random() < 0.3:
            suffix = self._run(string.digits, 2, 4) + self._run("!#", 0, 1)
            return self._words(1)[0].title() + suffix
        return self._run(self._pick([_HEX, _LETTERS_AND_DIGITS + "!#%^&*,;@$ "]), 8, 24)

    def _service_key(self) -> str:
        if self._chance.random() < 0.3:
            suffix = self._run(string.ascii_uppercase + string.digits, 16, 16)
            return self._pick(["AKIA", "ASIA"]) + suffix
        prefix = self._pick(
            ["AIza", "eyJ", "ghp_", "glpat-", "sk_live_", "sk-", "xoxb-"]
        )
        if prefix == "eyJ":
            return prefix + ".".join(self._run(_URL_SAFE, 20, 90) for _ in range(3))
        return prefix + self._run(_LETTERS_AND_DIGITS, 20, 48)

    def _key_body(self) -> str:
        lines = [self._run(_BASE64, 64, 64) for _ in range(self._chance.randint(1, 12))]
        return "".join(f"{line}\n" for line in lines)

    def _placeholder(self) -> str:
        name = self._pick(_SECRET_NAMES)
        return self._pick(_PLACEHOLDERS).format(self._pick([name, name.upper()]))

    def _identifier(self) -> str:
        first, *rest = self._words(self._chance.randint(2, 5))
        delimited = self._pick("__.").join([first, *rest])
        camel_case = first + self._pick(["", "", "."]) + "".join(map(str.title, rest))
        return self._pick([camel_case, delimited]) + self._pick(
            ["", "", "()", "2", "_v1"]
        )
