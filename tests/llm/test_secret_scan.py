"""All credentials in this file are fake test data."""

import hashlib
import math
import random
import re

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.assignments import (
    SENSITIVE_PREFILTER_PATTERN,
    SENSITIVE_WORDS,
    find_sensitive_literals,
)
from tallyhouse.llm.secret_scan import MASK, find_secrets, mask_secrets
from tests.llm import made_up

BASELINE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_baseline_spans(text, whole=False):
    matches = [
        (match.start(0 if whole else group), rule_index, match.end(group), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASELINE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


@pytest.mark.parametrize(
    "text, expected",
    [
        ('a = "Zq81"\nb = a + "xW!7"\ndbPassword = b', ["Zq81", "xW!7"]),
        ('a="Zq81"; b="xW!7"; pwd=a+b', ["Zq81", "xW!7"]),
        (
            'k = "Zq81"\nk += "xW!7"\nconnect(user="ann", passphrase=k)',
            ["Zq81", "xW!7"],
        ),
        ("RAW=Zq81xW7k\nexport DB_PASS=${RAW}", ["Zq81xW7k"]),
        ('raw = "Zq81xW7k"; auth = f"{raw}"', ["Zq81xW7k"]),
        ('{"client_secret_v2": "Zq81\\"xW!7", "user": "Zq81xW7k"}', ['Zq81\\"xW!7']),
        ("db:\n  pwd: tangerines\n  host: Zq81xW7k", ["tangerines"]),
        ("- name: API_TOKEN\n  value: Zq81xW7k", ["Zq81xW7k"]),
        (
            '<password>Zq81xW7k</password><add key="ApiKey" value="Yp70wV6j"/>',
            ["Zq81xW7k", "Yp70wV6j"],
        ),
        (
            'let signing_key: &str = "Zq81xW7k"; accessKey := `Yp70wV6j`',
            ["Zq81xW7k", "Yp70wV6j"],
        ),
        (
            "env['SECRET_KEY'] = 'Zq81xW7k'; put('auth.token', 'Yp70wV6j')",
            ["Zq81xW7k", "Yp70wV6j"],
        ),
        (
            '#define WIFI_PASS "Zq81xW7k"\nrun --password Yp70wV6j',
            ["Zq81xW7k", "Yp70wV6j"],
        ),
        ('url = "db://ann:Zq81xW7k@db.test/x"', ["Zq81xW7k"]),
        ("Authorization: Bearer Zq81xW7k", ["Zq81xW7k"]),
        ('user, password = "administrator1", "Zq81xW7k"', ["Zq81xW7k"]),
        ('pwd, user, port := "Zq81xW7k", "administrator1", 5432', ["Zq81xW7k"]),
        ('a, b = "Zq81xW7k", "Yp70wV6j"\na, b = b, a\ntoken = a', ["Yp70wV6j"]),
        ('connect(\n  host, pwd="Zq81xW7k", user="administrator1"\n)', ["Zq81xW7k"]),
        ('connect(\n  host, pwd="Zq81xW7k",\n)', ["Zq81xW7k"]),
        (
            'a = "Yp70wV6j"; db.setPassword("Zq81xW7k").withApiKey(a).setUser("Xo69vU5i")',
            ["Yp70wV6j", "Zq81xW7k"],
        ),
        ('System.setProperty("db.password", "Zq81xW7k")', ["Zq81xW7k"]),
        (
            "private_key: |\r\n  Zq81xW7k\r\n  Yp70wV6j\r\nhost: Xo69vU5i",
            ["Zq81xW7k", "Yp70wV6j"],
        ),
        ("script: |\n  cd /srv/app1\n  export PASS=Zq81xW7k", ["Zq81xW7k"]),
        (
            'token = base64.b64decode("Zq81xW7k"); let pwd = String::from("Yp70wV6j")',
            ["Zq81xW7k", "Yp70wV6j"],
        ),
        (
            'pwd = os.getenv("DB_1") or "Zq81xW7k"\ntoken = os.environ.get("T", "Yp70wV6j")',
            ["Zq81xW7k", "Yp70wV6j"],
        ),
        (
            'PASS=${GIVEN:-Zq81xW7k}\npassword: "${db.given:Yp70wV6j}"',
            ["Zq81xW7k", "Yp70wV6j"],
        ),
        ('pwd = \\\n    "Zq81xW7k"', ["Zq81xW7k"]),
        (
            'api_keys = "Zq81xW7k"; compass = "Yp70wV6j"; max_tokens = 123456',
            ["Zq81xW7k"],
        ),
        (
            'all = [("Zq81xW7k", "ab"), ["Yp70wV6j"]]; f(tokens=all, "Xo69vU5i")',
            ["Zq81xW7k", "Yp70wV6j"],
        ),
        (
            'f(secrets=["ann:Zq81xW7k", "Yp70wV6j"], "Xo69vU5i")',
            ["ann:Zq81xW7k", "Yp70wV6j"],
        ),
        (
            "api_keys:\n- Zq81xW7k\n- Yp70wV6j\nhosts:\n- Xo69vU5i",
            ["Zq81xW7k", "Yp70wV6j"],
        ),
        (
            "secrets:\n  db:\n    value: Zq81xW7k\n    name: Yp70wV6j\nother: Xo69vU5i",
            ["Zq81xW7k"],
        ),
        (
            '{"password": {"hint": "}", "plain": "Zq81xW7k"}, "other": "Xo69vU5i"}',
            ["Zq81xW7k"],
        ),
        ('tokens = ["the", "tokenization", "of", "sentences"]', []),
        (
            'pwd = vault.get("prod-db-2024")\ntoken = read("/run/Zq81xW7k")\nPASS=${GIVEN:?Missing1}',
            [],
        ),
        ('a = "Zq81xW7k"\na = read()\ntoken = a', []),
        (
            'password_file = "/etc/Zq81xW7k"; token_url = "https://a.test/1"; tokenizer = "Zq81xW7k"',
            [],
        ),
        (
            'password = os.environ["DB"]\npwd = user_input\nsecret = "<your secret>"\npass: ${UNSET}',
            [],
        ),
        ('if password == "Zq81xW7k": pass\nShe knew the secret: nothing lasts.', []),
    ],
)
def test_finds_literals_assigned_to_sensitive_names(text, expected):
    assert [
        text[start:end]
        for start, end, _, _ in sorted(find_sensitive_literals(text, 0.5))
    ] == expected


def test_adversarial_inputs_run_in_linear_time():
    doubling_source = 'a = "Zq81xW7k"\n' + "a = a + a\n" * 20_000 + "token = a"
    assert [
        finding[:3] for finding in find_sensitive_literals(doubling_source, 0.5)
    ] == [(5, 13, "token")]
    for text in [
        "token=" * 50_000,
        'token="' * 50_000,
        "a-" * 200_000,
        "token" + " " * 300_000,
        "a:" * 100_000,
    ]:
        assert len(list(find_sensitive_literals(text, 0.5))) <= 50_000
    unclosed_fragments = [
        " token: |\n",
        "str(",
        "${a:",
        "setToken(",
        "[",
        '("a", ',
        "pwd: {",
        "://a:",
    ]
    for fragment in [*unclosed_fragments, "a, pwd = 1,\n", "a--", "1."]:
        assert (
            len(list(find_sensitive_literals("token = " + fragment * 50_000, 0.5)))
            <= 50_000
        )


def test_prefilter_matches_every_sensitive_word():
    assert all(re.search(SENSITIVE_PREFILTER_PATTERN, word) for word in SENSITIVE_WORDS)


def test_sample_matches_baseline_rules(spark, sample_dir, sample_rows):
    expected = {
        row["doc_id"]: find_baseline_spans(row["text"], whole=True)
        for row in sample_rows("documents")
    }
    results = queries.secret_spans(spark, sample_dir).collect()
    assert len(results) == len(expected) and any(expected.values())
    for row in results:
        expected_spans = [":".join(map(str, span)) for span in expected[row.doc_id]]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in expected[row.doc_id])
            for kind, *_ in BASELINE_RULES
        )
        assert set(expected_spans) <= set(row.spans.split(","))


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    text = f'🙂 {"0" * 24}api_key = "{"0a" * 12}" AKIA{"Z" * 16} token=short'
    made_up.documents(spark, [(1, text), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    matched_row, null_text_row = sorted(
        queries.secret_spans(spark, str(tmp_path)).collect()
    )
    expected_spans = "hex:2:27,assign:26:61,hex:37:61,access:63:83"
    assert matched_row[:5] == (
        1,
        1,
        1,
        2,
        hashlib.sha256(expected_spans.encode()).hexdigest(),
    )
    assert [
        span for span in matched_row.spans.split(",") if not span.startswith("literal")
    ] == expected_spans.split(",")
    assert null_text_row[:] == (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


def test_edge_case_rows_match_baseline_rules(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWd",
        "ſecret",
        "api_key",
        "=",
        ":",
        " ",
        '"',
        "AKIA",
        "ABCDEFG1",
        "0123456789ab",
        "🙂",
        "\n",
    ]
    rows = made_up.EDGE_CASE_ROWS + [
        (0, "".join(rng.choices(fragments, k=40))) for _ in range(2000)
    ]
    result = find_secrets(made_up.documents(spark, rows))
    made_up.assert_keeps_other_columns(result, "secrets")
    result_rows = result.collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        assert [
            tuple(secret[:3]) for secret in row.secrets if secret.kind != "literal"
        ] == find_baseline_spans(row.text)


def test_masking_removes_all_detected_secrets(spark, no_docs):
    texts = {
        1: f'é token = "{"0a" * 20}" and x = "Zq81xW!7"; pwd = x',
        2: None,
        3: "plain",
    }
    docs = made_up.documents(spark, list(texts.items())).selectExpr(
        "*", "-1 AS n_chars"
    )
    masked = find_secrets(mask_secrets(docs, length_col="n_chars")).collect()
    texts[1] = 'é token = "[SECRET]" and x = "[SECRET]"; pwd = x'
    assert {row.doc_id: row.text for row in masked} == texts and not any(
        row.secrets for row in masked
    )
    assert {row.doc_id: row.n_chars for row in masked} == {
        1: len(texts[1]),
        2: -1,
        3: -1,
    }
    assert mask_secrets(no_docs).collect() == find_secrets(no_docs).collect() == []


SECRET_TEMPLATES = [
    'client.setToken("{}")',
    "https://ci:{}@git.test/x",
    "https://" + "u" * 500 + ":{}@git.test/x",
    "long" * 200 + '_pwd = "{}"',
    "- name: PWD" + " " * 500 + "\n  value: {}",
    "pwd: " + "Type." * 100 + 'str = "{}"',
    'pwd = ""' + " " * 500 + '+ "{}"',
    'pwd = os.getenv("' + "A" * 500 + '", "{}")',
    "a, " * 100 + "pwd = " + "1, " * 100 + '"{}"',
    'a = "{}"; pwd = a',
    "<pwd>{}</pwd>",
    "run --pwd {}",
    "pwd: |\n  {}",
    'PGPASSWORD="{}"',
    'api_keys = ["short", "{}"]',
    "password:\n  value: {}",
]


@pytest.mark.parametrize("length", [10, 300, 100_000])
def test_masks_secrets_of_any_length_in_every_template(spark, length):
    secret = "Zq8!" + "".join(
        random.Random(length).choices("ghjkXYZ789!", k=length - 4)
    )
    docs = made_up.documents(
        spark,
        [
            (doc_id, template.format(secret))
            for doc_id, template in enumerate(SECRET_TEMPLATES)
        ],
    )
    assert [row.text for row in mask_secrets(docs).orderBy("doc_id").collect()] == [
        template.format(MASK) for template in SECRET_TEMPLATES
    ]


def test_score_uses_entire_value():
    noise = "".join(random.Random(0).choices("ghjkXYZ789!", k=50_000))
    assert (
        len(
            list(
                find_sensitive_literals(f'pad = "{"x" * 5000}{noise}"\npwd = pad', 0.5)
            )
        )
        == 1
    )


def reference_score(value):
    if len(value) < 6 or len(set(value)) == 1:
        return 0
    entropy = sum(
        value.count(char) / len(value) * math.log2(len(value) / value.count(char))
        for char in set(value)
    )
    num_char_classes = sum(
        bool(re.search(pattern, value)) for pattern in ("[a-z]", "[A-Z]", "[0-9]", "!")
    )
    return min(1, 0.3 + 0.1 * entropy + 0.08 * num_char_classes)


@pytest.mark.parametrize("seed", range(5))
def test_generated_programs_match_reference_evaluator(seed):
    rng = random.Random(seed)
    sensitivities = {
        "x": 0,
        "y": 0,
        "key_file": 0,
        "pwd": 0.9,
        "myAuth": 0.75,
        "secrets": 1,
    }
    for _ in range(300):
        text, spans_by_name, expected = "", {}, {}
        for name in rng.choices(list(sensitivities), k=8):
            is_append = name in spans_by_name and rng.random() < 0.2
            text, spans = text + name + (" += " if is_append else " = "), (
                list(spans_by_name[name]) if is_append else []
            )
            for operand_index in range(rng.randint(1, 3)):
                text += " + " * (operand_index > 0)
                if spans_by_name and rng.random() < 0.5:
                    source = rng.choice(list(spans_by_name))
                    text, spans = (
                        text + rng.choice([source, f'f"{{{source}}}"']),
                        spans + spans_by_name[source],
                    )
                else:
                    literal = "".join(
                        rng.choices(
                            rng.choice(["q", "qz", "qzQ7!"]), k=rng.randint(1, 5)
                        )
                    )
                    text, spans = text + repr(literal), [
                        *spans,
                        (len(text) + 1, len(text) + 1 + len(literal)),
                    ]
            text, spans_by_name[name] = text + rng.choice(["\n", "; "]), spans
            if (
                score := sensitivities[name]
                * reference_score("".join(text[start:end] for start, end in spans))
            ) >= 0.5:
                expected = dict.fromkeys(spans, (name, pytest.approx(score))) | expected
        assert {
            finding[:2]: finding[2:] for finding in find_sensitive_literals(text, 0.5)
        } == expected, text
