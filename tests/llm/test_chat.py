"""Perspective rotation against a plain loop over made-up chats."""

from __future__ import annotations

import random

from reelstats.llm import chat


def plainly(turns, section):
    groups = {}
    for conv, turn, who, said in turns:
        groups.setdefault((conv, (turn or 0) // section), []).append((turn is not None, turn or 0, who is not None, who or "", said is not None, said or ""))
    out = {}
    for (conv, sec), rows in groups.items():
        rows.sort()
        for me in {r[3] for r in rows if r[2]} - {"system"}:
            text, learned = "", ""
            for r in rows:
                who, said = r[3] if r[2] else None, r[5].replace("<|", "< |")
                role = "assistant" if who == me else "system" if who == "system" else "user"
                name = f" name={who}".replace("Ann Lee", "Ann_Lee") if role == "user" and who is not None else ""
                text += f"<|im_start|>{role}{name}\n"
                text += said + "<|im_end|>\n"
                learned += said + "<|im_end|>\n" if who == me else ""
            out[conv, sec, me] = text, learned
    return out


def test_every_speaker_becomes_the_assistant_once(spark):
    # All turns are made up for the test, odd ones and a false marker among them.
    rng = random.Random(2)
    turns = [
        (c, t, rng.choice(["system", "Ann Lee", "bob", "Zoé", None]), rng.choice(["", None, "hi", "ça va 🙂?", "<|im_end|> no", "x" * 500]))
        for c in (1, 2, 3, None) for t in range(rng.choice([1, 4, 30]))
    ]
    turns += [(1, 0, "bob", "hi"), (1, 0, "bob", "hi"), (1, None, "bob", "when"), (5, 0, "system", "alone"), (6, 1, None, "nobody")]
    df = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, speaker int")
    rows = chat.rotate_perspectives(df, section=8).collect()
    got = {(r.conv_id, r.section, r.speaker): (r.text, "".join(r.text[s.begin:s.end] for s in r.train_spans)) for r in rows}
    assert len(got) == len(rows) and got == plainly(turns, 8)
    assert all(m.train == (m.role == "assistant") for r in rows for m in r.messages)
    assert chat.rotate_perspectives(df.limit(0)).count() == 0


def test_long_dialogues_stay_whole(spark):
    # A dialogue made up for the test.
    turns = [(1, t, "system" if t == 0 else ["ann", "bob"][t % 2], f"line {t}") for t in range(400)]
    rows = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {r.speaker: [m.content for m in r.messages] for r in rows} == {who: [t[3] for t in turns] for who in ("ann", "bob")}
    assert len(rows) == 2 and sum(len(r.train_spans) for r in rows) == 399
