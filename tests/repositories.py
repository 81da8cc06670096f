"""Sample repositories and their hand-computed expected metrics."""

import math

HOST = "https://git.example.com/ann"

FILES = {
    "alpha": {
        "a.py": (
            '"""\ndef ghost(a, b, c)\nimport hidden\n"""\nimport os\n'
            "from collections import deque\n\n# n = 0\ndef walk(rows, limit):\n"
            "    total = 0\n    for r in rows:\n        for c in r:\n"
            "            total += c\n    return total\n"
        ),
        "notes.txt": "import nope\n",
        "pkg/B.PY": (
            "import os\r\nimport numpy as np\r\ndef zero():\r\n"
            "    total = 0\r\n    return total\r\n\r\n"
        ),
        "pkg/__init__.py": "",
    },
    "oneliner": {
        "m.py": '"""One line."""\nimport os\ndef f(a):\n    for i in a:\n        x = i\n',
        "n.py": "y = 2\n",
    },
    "hidden": {
        ".tools/t.py": "import re\n",
        "__main__.py": "import sys\nfor a in sys.argv:\n    pass\n",
        "_priv/p.py": "import re\n",
        "blank.py": "",
        "plain.py": "# nothing\n",
    },
    "comments": {"c.py": "# a = 1\n\n"},
    "empty": {},
    "reloader": {"r.py": "import os\nimportlib.reload(os)\n"},
}

EXPECTED_METRICS = {
    "alpha": (13, "[os,collections,numpy]", 2 / 3, 300 / 13, 2.5, 0.15),
    "oneliner": (1, "[]", 0.0, 0.0, 1.0, 1 / 3),
    "hidden": (5, "[re,sys]", 0.2, 20.0, 0.0, 0.0),
    "comments": (0, "[]", 0.0, math.nan, 0.0, 0.5),
    "empty": (0, "[]", 0.0, math.nan, 0.0, 0.0),
    "reloader": (2, "[os]", 0.0, 0.0, 0.0, 0.0),
}

FILE_ROWS = [
    (key, path, text) for key, files in FILES.items() for path, text in files.items()
]


def records(host=HOST):
    return [(f"{host}/{key}", *metrics) for key, metrics in EXPECTED_METRICS.items()]
