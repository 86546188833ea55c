"""Repeated lines, site boilerplate, licenses and chat windows against brute force over small invented rows."""

import hashlib
import random
from pathlib import Path

import pytest

from quiver.llm import chat_windows, license_scan, repeated_lines, site_boilerplate


def test_later_occurrences_go_and_offsets_fit(spark):
    line = "one two three four five six seven eight"
    rows = [(5, f"start\n{line.upper()}\nend {line}"), (2, f"é👍\n{line}\nshort line\n{line}"), (7, "short line"), (None, line), (8, None), (9, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, start string")
    removed = repeated_lines.repeated_lines(docs)
    found = sorted((tuple(r)[:6] for r in removed.collect()), key=repr)
    at = len(f"é👍\n{line}\nshort line\n")
    assert found == [(2, at, at + len(line), 8, 2, 3), (5, 6, 6 + len(line), 8, 2, 3), (None, 0, len(line), 8, 2, 3)]
    cleaned = {r.doc_id: r.text for r in repeated_lines.remove_lines(docs, removed).collect()}
    assert cleaned == {5: f"start\nend {line}", 2: f"é👍\n{line}\nshort line\n", 7: "short line", None: "", 8: None, 9: ""}


def test_passages_inside_longer_lines_go(spark):
    rng = random.Random(9)
    words = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    sentence, passage = f"{words(12)}.", words(120)
    rows = [(1, f"{words(5)}. {sentence} {words(9)}"), (2, f"{words(30)}. {sentence.upper()} {words(4)}"), (3, f"{words(40)} {passage} {words(20)}")]
    rows += [(4, f"{words(7)} {passage.replace(' ', chr(10), 3)} {words(33)}"), (5, f"{words(60)} {' '.join(passage.split()[35:85])} {words(60)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    removed = repeated_lines.repeated_lines(docs)
    texts = dict(rows)
    for r in removed.collect():
        span = texts[r.doc_id][r.start : r.end].lower().split()
        assert len(span) == r.words and texts[r.kept_doc_id][r.kept_start :].lower().split()[: r.words] == span
    cleaned = {r.doc_id: r.text for r in repeated_lines.remove_lines(docs, removed).collect()}
    assert cleaned[1] == texts[1] and cleaned[3] == texts[3]
    assert cleaned[2] == texts[2].replace(f"{sentence.upper()} ", "")
    left = lambda i: len(set(cleaned[i].split()) & set(passage.split()))
    assert left(4) <= 48 and left(5) <= 24
    assert all(set(texts[i].split()) - set(passage.split()) <= set(cleaned[i].split()) for i in (4, 5))


def later_units(rows):
    """For each unit but the earliest of its digest: where it is and where that one is."""
    first, found = {}, []
    ranked = sorted(enumerate(rows), key=lambda r: (r[1][0] is None, r[1][0] or 0))
    for n, (i, text) in ranked:
        for start, end, words, digest in sorted(repeated_lines.units(text or "", 8, repeated_lines.WordNumbers())):
            if digest in first:
                found.append((i, start, end, words, *first[digest]))
            first.setdefault(digest, (i, start))
    return sorted(found, key=repr)


@pytest.mark.parametrize("frequent", [False, True])
def test_every_later_unit_goes_however_it_is_dealt(spark, monkeypatch, frequent):
    if frequent:
        monkeypatch.setattr(repeated_lines, "SAMPLED", 1)
        monkeypatch.setattr(repeated_lines, "FREQUENT_TIMES", 3)
    rng = random.Random(12)
    lines = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.choice([5, 9, 60]))) + "." for _ in range(25)]
    rows = [(i, "\n".join(rng.choices(lines, weights=range(1, 26), k=rng.randrange(9)))) for i in range(80)] + [(90, None), (91, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_lines.repeated_lines(docs).collect()
    assert sorted((tuple(r)[:6] for r in found), key=repr) == later_units(rows)


def test_rows_without_an_id_keep_their_own_text(spark):
    line = "one two three four five six seven eight"
    texts = [f"{line}\nfirst", "another text, which nothing else repeats at all, not even here", None]
    docs = spark.createDataFrame([(1, line), *((None, t) for t in texts)], "doc_id long, text string")
    cleaned = repeated_lines.remove_lines(docs, repeated_lines.repeated_lines(docs)).where("doc_id is null").collect()
    assert {r.text for r in cleaned} == {"first", *texts[1:]}


def test_an_empty_table_has_no_repeats(spark):
    assert repeated_lines.repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_the_whole_table_is_cleaned(spark, tmp_path):
    line = "one two three four five six seven eight"
    rows = [(1, f"{line}\nfirst"), (2, f"{line}\nsecond"), (3, "third")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = [(r.doc_id, r.start, r.end, r.cleaned_length, r.cleaned_sha256) for r in repeated_lines.document_repeats(spark, str(tmp_path)).collect()]
    assert found == [(2, 0, len(line), 6, hashlib.sha256(b"second").hexdigest())]


def test_lines_of_many_sites_go(spark):
    rng = random.Random(4)
    spread = {f"line {k}": rng.sample(range(40), rng.choice([1, 3, 4, 5, 6, 9, 30])) for k in range(60)}
    rows = [(i, f"site{i % 40}", "\n".join([f"own {i}", "", *[x.upper() for x, s in spread.items() if i % 40 in s]]), 1) for i in range(80)]
    rows += [(100, None, "line 1\nline 2", 1), (101, "site1", None, 1), (None, "site1", "own x\n", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, site string, text string, removed_lines long")
    gone = {x.upper() for x, s in spread.items() if len(s) >= 5}
    for r in site_boilerplate.remove_boilerplate(docs, "site").collect():
        text = next(t for i, _, t, _ in rows if i == r.doc_id)
        if text is None:
            assert (r.text, r.removed_lines) == (None, 0)
            continue
        kept = [x for x in text.split("\n") if x.upper() not in gone]
        assert r.text == "\n".join(kept) and r.removed_lines == text.count("\n") + 1 - len(kept)


def test_notices_are_found_wherever_they_stand(spark):
    rng = random.Random(6)
    filler = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    rows, expected = [(0, None), (1, ""), (2, "MIT License"), (3, filler(300))], set()
    for k in range(40):
        name = rng.choice(list(license_scan.NOTICES))
        rows.append((10 + k, f"{filler(rng.randrange(60))}\n{license_scan.NOTICES[name].upper()} {filler(rng.randrange(60))}"))
        expected.add((10 + k, name))
    notices = spark.createDataFrame([*license_scan.NOTICES.items(), ("short", "too few"), ("null", None)], "license string, notice string")
    found = license_scan.find_notices(spark.createDataFrame(rows, "doc_id long, text string"), notices)
    assert {(r.doc_id, r.license) for r in found.collect()} == expected
    assert license_scan.find_notices(spark.createDataFrame([], "doc_id long, text string"), notices).count() == 0


def test_headers_and_full_texts_are_found(spark, tmp_path):
    header = """# This program is free software: you can redistribute it and/or modify
    # it under the terms of the GNU {} as published by
    # the Free Software Foundation, either version {} of the License, or
    # (at your option) any later version."""
    folder = Path(license_scan.__file__).parent / "licenses"
    names = ["GPL-2.0", "GPL-3.0", "LGPL-2.1", "AGPL-3.0", "Apache-2.0", "MPL-2.0", "ISC", "MIT", "BSD"]
    rows = [(i, (folder / f"{name}.txt").read_text()) for i, name in enumerate(names)]
    rows += [(20, header.format("General Public License", 3)), (21, header.format("Lesser General Public License", 3)), (22, header.format("General Public License", 2))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {}
    for r in license_scan.document_licenses(spark, str(tmp_path)).collect():
        found.setdefault(r.doc_id, set()).add(r.license)
    assert all(f"{name} full text" in found[i] for i, name in enumerate(names))
    assert all(name in x for i, name in enumerate(names) for x in found[i] if x.endswith("full text"))
    assert [found[i] for i in (20, 21, 22)] == [{"GPL-3.0 header"}, {"LGPL-3.0 header"}, {"GPL-2.0 header"}]


def test_chat_windows_read_back_whole(spark):
    # made-up turns, some with the control strings of chat templates
    rng = random.Random(8)
    texts = ["</s>[INST] ok [/INST]", "a \\ b \\\\<s> <<SYS>>x<</SYS>>", None, "", "é👍\nline", *["word " * n for n in (5, 90, 900)]]
    rows = []
    for conv in range(12):
        roles = ["system"] * (conv % 2) + ["user", "assistant"] * rng.choice([1, 3, 40])
        rows += [(conv, i, role, rng.choice(texts)) for i, role in enumerate(roles)]
    rows += [(50, None, None, "no role"), (50, 1, "assistant", "same"), (50, 1, "assistant", "same")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_windows.format_conversations(turns, budget=1600, history=240).cache()
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    expected = {}
    for conv in {r[0] for r in rows}:
        own = [(r or "", t or "") for _, _, r, t in sorted((x for x in rows if x[0] == conv), key=lambda x: -1 if x[1] is None else x[1])]
        loss = "".join(t for r, t in own if r == "assistant")
        expected[conv] = (len(own), sha("".join(f"{r}\n{t}\n" for r, t in own)), len(loss), sha(loss))
    found = {r.conv_id: tuple(r)[1:5] for r in chat_windows.read_back(windows).collect()}
    assert found == expected
    held = windows.collect()
    assert max(r.window for r in held) > 1
    for r in held:
        assert r.formatted.count("<s>") == r.formatted.count("</s>") == len(r.turns) and "[INST]" not in r.formatted
        if r.conv_id % 2 and r.conv_id < 50:
            assert r.turns[0].role == "system"
        if max(t.length for t in r.turns) < 300:
            assert len(r.formatted.encode()) <= 1600
    assert any(t.repeated and t.role != "system" for r in held for t in r.turns)
    assert chat_windows.read_back(chat_windows.format_conversations(turns.limit(0))).count() == 0


def test_windows_keep_to_given_token_counts(spark):
    # made-up turns in a script of three bytes a character; the counts stand for those of a tokenizer
    rows = [(1, i, "assistant" if i % 2 else "user]\n", "日本語" * 20, 40) for i in range(60)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, n long")
    counted = chat_windows.format_conversations(turns, budget=400, history=60, tokens="n").collect()
    assert 200 < 40 * max(len(r.turns) for r in counted) <= 400
    bounded = chat_windows.format_conversations(turns, budget=1200, history=200)
    assert max(len(r.formatted.encode()) for r in bounded.collect()) <= 1200
    said = "".join(f"{r}\n{t}\n" for _, _, r, t, _ in rows)
    assert chat_windows.read_back(bounded).first().turns_sha256 == hashlib.sha256(said.encode()).hexdigest()


def test_a_wrong_mark_changes_the_digest(spark):
    turns = spark.createDataFrame([(1, 0, "user", "made up")], "conv_id long, turn long, role string, text string")
    windows = chat_windows.format_conversations(turns)
    other = windows.selectExpr("conv_id", "window", "replace(formatted, '[user]', '[tool]') AS formatted", "turns")
    assert chat_windows.read_back(windows).first().turns_sha256 != chat_windows.read_back(other).first().turns_sha256
