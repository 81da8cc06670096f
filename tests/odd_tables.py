"""Small edge-case tables. All data is synthetic, including the truncated and corrupted text."""

import json

from tests.support import timestamp_at_minute

HOST = "https://git.example.com"


def _make_code_block(prefix, n_lines=12):
    return "".join(f"{prefix}_{i} = {i}\n" for i in range(n_lines))


def _make_json_record(url, n_lines=1, **overrides):
    record = {
        "repository_url": url,
        "numberOfLines": n_lines,
        "libraries": "[os]",
        "nestingFactor": 0.5,
        "codeDuplication": "NaN",
        "averageParameters": 1,
        "averageVariables": 2.5e-1,
    }
    return json.dumps(record | overrides, separators=(",", ":"))


_COMMON_IMPORTS = (
    "import flask\nimport jinja2\nimport redis\nimport yaml\nimport click\n"
)

SOURCE_FILES = [
    ("alpha", "alpha/__init__.py", ""),
    ("alpha", "alpha.py", "import alpha\n"),
    ("alpha", "__init__.py", "from . import x\nfrom .. import y\n"),
    (
        "alpha",
        "__main__.py",
        "import alpha.a\r\nimport beta_core, os\rimport Flask\n\r",
    ),
    (
        "alpha",
        "alpha/a.py",
        "from .b import x\nfrom . import y\nfrom .. import z\nimport alpha.",
    ),
    (
        "alpha",
        "alpha/b.py",
        "from .c import x\nfrom ... import y\nfrom .b import me\n" + _COMMON_IMPORTS,
    ),
    (
        "alpha",
        "alpha/c.py",
        "from alpha.a import x\nfrom alpha.a import y\nimport alpha..b\n",
    ),
    (
        "alpha",
        "alpha/.py",
        "import 9lives\n import spaced\n  import indented\n\timport tabbed\n",
    ),
    ("alpha", "vendor/six.PY", _make_code_block("six")),
    (
        "alpha",
        "requirements.txt",
        "Flask==2\rbeta-core>=1\r\n# redis\n -e .\nunused\nFLASK\n",
    ),
    ("alpha", "unreadable.py", None),
    (
        "Alpha",
        "a b/[1]/例.py",
        "\ufeff# mark\n\u00a0\n \t\f\ne\u0301 = \u00fc\na\fb\u2028c\x85d\n",
    ),
    (
        "Alpha",
        "a b/z.py",
        '"""One line."""\nimport hidden\ndef f(a, b):\n# n\n"""\nx = 1\nx = 1',
    ),
    (
        "Alpha",
        "\U0001f680.py",
        "import rocket\nimportlib.reload(m)\nimport \nimport\tos\n",
    ),
    ("Alpha", "\uff21.py", "import wide\n    importlib.reload(m)\nimportant = 1\n"),
    ("Alpha", "requirements.txt", None),
    (
        "beta",
        "beta_core/__init__.py",
        "import gamma_core\nimport shared\n" + _COMMON_IMPORTS,
    ),
    ("beta", "shared/__init__.py", None),
    (
        "beta",
        "six.py",
        "# a copy\r\n" + _make_code_block("six").replace("\n", "\r\n\r\n"),
    ),
    ("beta", "old/six.py", _make_code_block("six")),
    ("beta", "seven.py", _make_code_block("seven")),
    (
        "beta",
        "run.py",
        'import six\nif __name__ == "__main__":\n    pass\n' + "    pass\n" * 6,
    ),
    (
        "gamma.git",
        "gamma_core/__init__.py",
        "import alpha\nimport beta_core\n" + _COMMON_IMPORTS,
    ),
    (
        "gamma.git",
        "shared/__init__.py",
        "def f():\ndef g(,):\ndef h( ):\ndefault = g(1, 2, 3)\n",
    ),
    ("gamma.git", "lib/seven.py", _make_code_block("seven")),
    (
        "gamma.git",
        "lib/loops.py",
        "for a in b:\n    for c in a:\n  # aside\n\n        while c:\n"
        "\t\t\t\t\t\t\t\t\tfor d in c:\n"
        "    async for e in a:\n        format(e)\nx = 1\n for f in b:\nfor(g) in b:\n",
    ),
    ("gamma.git", "long.py", "w" * 6000 + " = " + "a = b; " * 3000),
    ("comments", "c.py", "# a = 1\n\n"),
    ("no-python", "notes.txt", "import nope\n"),
    ("no-python", "a.py/README", "import nope\n"),
    ("no-python", "a.py.bak", None),
    ("unsubmitted", "u.py", "import flask\nimportlib.reload(m)\n"),
]

REPO_MESSAGES = [
    (9, f"{HOST}/bob/alpha", timestamp_at_minute(70)),
    (9, f"{HOST}/bob/alpha", timestamp_at_minute(70)),
    (2, f"{HOST}/ann/alpha//", timestamp_at_minute(65)),
    (11, f"{HOST}/bob/alpha/", timestamp_at_minute(5)),
    (12, f"{HOST}/ann/alpha", timestamp_at_minute(71)),
    (3, f"{HOST}/ann/Alpha", timestamp_at_minute(66)),
    (4, "beta", timestamp_at_minute(-3000)),
    (5, "code.example.org/cy/deep/gamma.git", timestamp_at_minute(67)),
    (6, f'{HOST}/ann/"tab\t\u00e9\\', timestamp_at_minute(68)),
    (7, None, timestamp_at_minute(69)),
    (7, None, timestamp_at_minute(69)),
    (8, "", timestamp_at_minute(120)),
    (13, "///", timestamp_at_minute(121)),
    (14, " ", timestamp_at_minute(122)),
    (15, f"{HOST}//comments", timestamp_at_minute(123)),
    (16, "ssh://host/no-python", timestamp_at_minute(124)),
    (17, None, timestamp_at_minute(125)),
]

_MANIFEST_CSV_LINES = [
    "\ufeffurl,note",
    f"{HOST}/ann/alpha,first",
    "",
    f'"{HOST}/ann/beta","a, b"',
    f'"{HOST}/ann/say""hi"""',
    f'"{HOST}/ann/unclosed',
    f'"{HOST}/ann/trailing"x',
    '"a"",b',
    '""',
    '"/",x',
    ",beta",
    ' "spaced"',
    '"',
]
MANIFEST_LINES = [
    *(
        (7, line_number, text)
        for line_number, text in enumerate(_MANIFEST_CSV_LINES, 1)
    ),
    (3, 1, f"{HOST}/ann/header"),
    (3, 40, f"{HOST}/bob/beta/"),
]

TOPIC_RECORDS = [
    ("users", 1, 5, None, f"{HOST}/ann/one".encode(), timestamp_at_minute(1)),
    ("users", 1, 5, None, f"{HOST}/ann/one".encode(), timestamp_at_minute(1)),
    ("users", 0, 9, b"key", f"{HOST}/bob/one".encode(), timestamp_at_minute(1)),
    ("users", 0, 10, None, f"{HOST}/ann/one//".encode(), timestamp_at_minute(2)),
    ("users", 0, 11, None, f"{HOST}/ann/private".encode(), timestamp_at_minute(3)),
    ("users", 1, 6, None, f"{HOST}/ann/main-only".encode(), timestamp_at_minute(4)),
    ("users", 1, 7, None, b"caf\xe9\xed\xa0\x80", timestamp_at_minute(5)),
    ("users", 1, 8, None, None, timestamp_at_minute(6)),
    ("users", 1, 9, None, b"1", timestamp_at_minute(7)),
    ("Users", 1, 5, None, f"{HOST}/ann/other-topic".encode(), timestamp_at_minute(0)),
]

GIT_REMOTES = [
    (1, f"{HOST}/ann/one", True),
    (2, f"{HOST}/bob/one", True),
    (3, f"{HOST}/ann/private", False),
    (4, f"{HOST}/ann/main-only", True),
    (5, f"{HOST}/ann/bare", True),
]

GIT_ENTRIES = [
    (1, "master", "a.py", False, b"import caf\xe9\r\nx = 1\n"),
    (1, "master", '_p/.h/"q" \\\u4f8b\n.PY', False, b""),
    (1, "master", "link.py", True, b"a.py"),
    (1, "master", "current", True, b"_p"),
    (1, "master", "logo.png", False, b"\x89PNG\x00"),
    (1, "Master", "other.py", False, b"import other\n"),
    (2, "master", "a.py", False, b"\xef\xbb\xbfimport re\nfor a in b:\n"),
    (3, "master", "secret.py", False, b"import secret\n"),
    (4, "main", "a.py", False, b"import main\n"),
    (4, "fix/master", "a.py", False, b"import fix\n"),
]

FILE_CHANGES = [
    (
        1,
        "alpha",
        "alpha/c.py",
        False,
        "import requests\nx = 1\n",
        timestamp_at_minute(10),
    ),
    (
        1,
        "alpha",
        "alpha/c.py",
        False,
        "import requests\nx = 1\n",
        timestamp_at_minute(10),
    ),
    (2, "comments", "c.py", True, None, timestamp_at_minute(10)),
    (3, "beta", "six.py", True, None, timestamp_at_minute(10)),
    (4, "beta", "shared/__init__.py", True, None, timestamp_at_minute(10)),
    (5, "fresh", "f.py", False, "import flask\nfor a in b:\n", timestamp_at_minute(10)),
    (6, "ghost", "never.py", True, None, timestamp_at_minute(10)),
    (7, "unsubmitted", "u.py", True, None, timestamp_at_minute(10)),
    (8, "alpha", "alpha/c.py", False, "import stale\n", timestamp_at_minute(9)),
    (9, "comments", "c.py", False, "import revived\n", timestamp_at_minute(1)),
    (10, "beta", "six.py", False, _make_code_block("six", 3), timestamp_at_minute(10)),
    (11, "alpha", "vendor/six.PY", False, None, timestamp_at_minute(2)),
    (12, "alpha", "alpha/__init__.py", False, "x = 1\n", timestamp_at_minute(2)),
    (13, "no-python", "notes.txt", False, "edited", timestamp_at_minute(2)),
]

PROCESSED_REPOS = [
    ("beta", 1),
    ("beta", 1),
    ("beta", 2),
    ("ALPHA", 1),
    ("comments", 2),
    ("x", 2),
]

EARLIER_RESULTS = [
    (2, 1, _make_json_record(f"{HOST}/bob/beta", 5) + ","),
    (
        1,
        9,
        _make_json_record(f"{HOST}/ann/beta/", 7, codeDuplication=12.5, extra=[1])
        + ",",
    ),
    (1, 1, _make_json_record('tab\t"\u00e9', 2**63 - 1)),
    (1, 2, _make_json_record("torn")[:40]),
    (1, 3, _make_json_record("torn")[:40] + _make_json_record("next") + ","),
    (1, 4, _make_json_record("first") + _make_json_record("second") + ","),
    (1, 5, ""),
    (1, 6, _make_json_record("") + ","),
    (1, 7, _make_json_record("quoted-count", "3") + ","),
    (1, 8, _make_json_record("gamma.git") + ","),
]

REPO_LABELS = [
    ("alpha", "web", False),
    ("Alpha", "games", False),
    ("beta", "web", True),
    ("comments", None, False),
    ("absent", "data", False),
]

TABLES = {
    "source_files": SOURCE_FILES,
    "repo_messages": REPO_MESSAGES,
    "manifest_lines": MANIFEST_LINES,
    "topic_records": TOPIC_RECORDS,
    "git_remotes": GIT_REMOTES,
    "git_entries": GIT_ENTRIES,
    "file_changes": FILE_CHANGES,
    "processed_repos": PROCESSED_REPOS,
    "earlier_results": EARLIER_RESULTS,
    "repo_labels": REPO_LABELS,
    "stdlib_modules": [("os",), ("re",)],
}
