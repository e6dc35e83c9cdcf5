import random
import re

from lodgeflow.llm.personal_data import CARD, EMAIL, PHONE, base_spans, find_spans, learn, luhn, personal_data_report

# All addresses and numbers here are made up for the tests.
CARD_NO, PHONE_NO = "4111 1111 1111 1111", "+1 (555) 010-9988"


def plain(text):
    out = [(0, *m.span()) for m in EMAIL.finditer(text)]
    out += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) <= 255 for p in m.group().split("."))]
    digits = lambda m: [c for c in m.group() if c in "0123456789"]
    out += [(2, *m.span()) for m in CARD.finditer(text) if 16 <= len(digits(m)) <= 19 and luhn("".join(digits(m)))]
    return out + [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]


def test_patterns_as_written():
    rng = random.Random(6)
    parts = ["a", "b.c", "@", "@", ".", "-", "_", " ", "é", "+", "1", "22", "255.", "1.2.3.4", CARD_NO, PHONE_NO, "x@y.z", "\n", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 12)))
        assert base_spans(text) == plain(text), text


def test_other_mentions_take_the_label(spark):
    rng = random.Random(9)
    rows = []
    for i in range(60):
        phone = f"+1 (555) {rng.randint(100, 999)}-{rng.randint(1000, 9999)}"
        rows.append((i, f"é call {phone} or mail u{i}@mail.example.com from 10.0.0.{i}, room {i}, year 2024"))
    rows += [(100, "pay with 4111111111111111 now. Later: 4111.1111.1111.1111, room 12"), (101, "no data in 2024, 3.5 or A4"), (102, None), (103, ""), (None, "a@b.cc")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, base string")
    got = {r["doc_id"]: r for r in personal_data_report(frame).collect()}
    assert got[0]["spans"] == "email:33:52,ip:58:66,phone:7:24"
    assert got[100]["n_card"] == 1 and got[100]["spans"] == "card:9:25,card:38:57"
    for d in (101, 102, 103):
        assert tuple(got[d])[1:5] == (0, 0, 0, 0) and got[d]["spans"] == ""
    assert got[None]["spans"] == "email:0:6"
    assert personal_data_report(frame.limit(0)).count() == 0


def test_badly_written_numbers_are_found_and_others_left_alone():
    rng = random.Random(2)
    number = lambda n: "".join(rng.choice("123456789") for _ in range(n))
    card = lambda: next(c for c in iter(lambda: number(16), "") if luhn(c))
    fillers = ["room 12", "in 2024", "on 2024-01-02", "3.14 or 2.5", "order no7", "page 3, 14", "v1.2.3", f"no. {number(16)}"]
    known = [f"call +{number(2)} {number(3)} {number(4)} {number(3)}", "pay with 4111 1111 1111 1111", "mail jo@mail.example.com", "from 10.0.0.7"]
    weights = learn([f"Please {rng.choice(known)} {rng.choice(fillers)}, or {rng.choice(fillers)}." for _ in range(1500)])
    planted = [(f"{number(3)} {number(4)} {number(4)}", 3) for _ in range(40)] + [(".".join(c[i : i + 4] for i in range(0, 16, 4)), 2) for c in (card() for _ in range(40))]
    hits = wrong = 0
    for bad, kind in planted:
        text = f"Please {'call' if kind == 3 else 'pay with'} {bad} now"
        hits += (kind, text.index(bad), text.index(bad) + len(bad)) in find_spans(text, weights)[1]
        wrong += len(find_spans(f"Nothing {rng.choice(fillers[:7])}, and {rng.choice(fillers[:7])} here", weights)[1])
    assert hits >= 76 and wrong == 0


def test_long_text_is_read_whole():
    text = "7 x@ " * 50_000 + "a@b.cc"
    found = find_spans(text, learn([]))
    assert found[0] == [(0, len(text) - 6, len(text))]
    assert find_spans("7" * 400_000, learn([]))[0] == []
