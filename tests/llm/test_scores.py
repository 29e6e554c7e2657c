"""Scores of texts: odd rows, hidden words, and accuracy on texts that the models have not seen."""

import math
import os
import time
from collections import Counter

import pyarrow as pa
import numpy as np
import pytest
from pyspark.sql import functions as F

from pickwise.llm import fertility, maxent_lm, quality_gam, toxicity
from pickwise.llm.fingerprints import containment, distinct_shingles, fingerprint, merge, resemblance
from pickwise.llm.quotes import format_threads
from pickwise.llm.tables import tokenizer_file

ODD = [(1, None), (2, ""), (3, "word " * 20_000), (3, "word " * 20_000), (None, "no id"), (4, "漢字 é \n\n x")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string").selectExpr("*", "'x' as label", "1 as n")


@pytest.mark.parametrize("job", [quality_gam.quality_scores, toxicity.toxicity_scores])
def test_held_out_accuracy(spark, medium_dir, job):
    label = "quality" if job is quality_gam.quality_scores else "toxic"
    labels = spark.read.parquet(os.path.join(medium_dir, "labels.parquet"))
    rows = job(spark, medium_dir).where("held_out").join(labels, "doc_id")
    assert rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > 0.9


def test_models_take_odd_rows(spark, odd):
    labels = spark.createDataFrame([(1, 1, 0), (3, 0, 1), (4, 1, 0)], "doc_id long, quality int, toxic int")
    for module in (quality_gam, toxicity):
        for rows in (labels, labels.limit(0)):
            score = module.score_column(module.train(odd, rows))("text")
            found = [r[0] for r in odd.select(score).collect()]
            assert len(found) == len(ODD) and all(0 <= x <= 1 for x in found)


def test_hidden_words_are_restored(spark):
    # made-up words for the test
    plain = spark.createDataFrame([("gladly gladder glade hidden hid hide words word wording",)] * 3, "text string")
    decoder = toxicity.learn_decoder(plain)
    assert [decoder(w) for w in ("gl@dly", "h1dd3n!!", "w.o.r.d", "woooord", "word###", "1234")] == ["gladly", "hidden", "word", "word", "word", "1234"]
    assert "hidden" in toxicity.restored_words(pa.array(["so h i d d e n here"]), decoder)[0]


def test_spaced_out_words_are_split(spark):
    # made-up texts for the test
    plain = spark.createDataFrame([("you are a moron and i am an idiot or a fool",)] * 3, "text string")
    decoder = toxicity.learn_decoder(plain)
    for text, word in (("such a m o r o n here", "moron"), ("well y o u i d i o t there", "idiot"), ("I m 0 r o n", "moron")):
        found, _, place = toxicity.restored_words(pa.array([text]), decoder)
        assert word in [found[k] for k in place]


def test_rare_insults_are_learned(spark):
    # made-up texts for the test: one in twelve holds an insult, and no word but that tells them apart
    rows = [(i, f"word{i} some plain words {'dimwit' if i % 12 == 1 else 'people'} said", int(i % 12 == 1)) for i in range(75)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    insult, plain = model.score(pa.array(["what a dimwit", "what a day"]))
    assert "dimwit" in model.weights and insult > 0.5 > plain


def test_language_model_counts(spark, odd):
    rows = maxent_lm.score_texts(spark, odd, F.coalesce(F.col("doc_id") == 4, F.lit(True))).collect()
    counts = Counter({"word": 40_000, None: 4})
    total = math.log10(sum(counts.values()) + len(counts) + 1)
    long = next(r for r in rows if r.doc_id == 3)
    assert len(rows) == len(ODD) and long.n_tokens == long.n_known == 20_001 and long.train_tokens == 40_004
    assert long.base_score == pytest.approx(20_000 * math.log10(40_001) + math.log10(5) - 20_001 * total)
    assert all(r.score < 0 for r in rows)


def test_word_order_counts_within_a_class(spark):
    # made-up texts for the test; all words end alike, so only the words before tell them apart
    known, mixed = "red bed fed led wed", "led fed bed red wed"
    texts = spark.createDataFrame([(i, known) for i in range(60)] + [(100, known), (101, mixed)], "doc_id long, text string")
    rows = {r.doc_id: r for r in maxent_lm.score_texts(spark, texts, F.col("doc_id") >= 100).collect()}
    assert rows[100].base_score == pytest.approx(rows[101].base_score)
    assert 0 > rows[100].score > rows[101].score + 1.5


def test_fertility_figures(spark, odd):
    figures = fertility.with_verdict(fertility.text_figures(odd, tokenizer_file("piece_bpe_32k.model"))).collect()
    by_id = {r.doc_id: r for r in figures}
    assert len(figures) == len(ODD) and by_id[1].n_words == by_id[2].n_words == 0 and not by_id[1].kept
    assert by_id[3].n_repeat_words == by_id[3].n_words == 20_000 and by_id[3].base_failed
    assert (by_id[4].n_words, by_id[4].word_chars, by_id[4].n_dup_lines) == (3, 4, 0)


def test_fertility_keeps_clean_text_of_other_languages(spark):
    # openings of the Declaration of Human Rights; the noise is made up for the test
    clean = {
        "fi": "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto, ja heidän on toimittava toisiaan kohtaan veljeyden hengessä. Jokainen on oikeutettu kaikkiin tässä julistuksessa esitettyihin oikeuksiin ja vapauksiin ilman minkäänlaista rotuun, väriin, sukupuoleen, kieleen, uskontoon, poliittiseen tai muuhun mielipiteeseen, kansalliseen tai yhteiskunnalliseen alkuperään, omaisuuteen, syntyperään tai muuhun tekijään perustuvaa erotusta.",
        "et": "Kõik inimesed sünnivad vabadena ja võrdsetena oma väärikuselt ja õigustelt. Neile on antud mõistus ja südametunnistus ja nende suhtumist üksteisesse peab kandma vendluse vaim. Igal inimesel peavad olema kõik käesoleva deklaratsiooniga väljakuulutatud õigused ja vabadused, olenemata rassist, nahavärvusest, soost, keelest, usulisest, poliitilisest või muudest veendumustest.",
        "hu": "Minden emberi lény szabadon születik és egyenlő méltósága és joga van. Az emberek, ésszel és lelkiismerettel bírván, egymással szemben testvéri szellemben kell hogy viseltessenek. Mindenki, bármely megkülönböztetésre, nevezetesen fajra, színre, nemre, nyelvre, vallásra, politikai vagy bármely más véleményre, nemzeti vagy társadalmi eredetre, vagyonra, születésre, vagy bármely más körülményre való tekintet nélkül hivatkozhat a jelen Nyilatkozatban kinyilvánított összes jogokra és szabadságokra.",
        "tr": "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar. Akıl ve vicdana sahiptirler ve birbirlerine karşı kardeşlik zihniyeti ile hareket etmelidirler. Herkes, ırk, renk, cinsiyet, dil, din, siyasi veya diğer herhangi bir akide, milli veya içtimai menşe, servet, doğuş veya herhangi diğer bir fark gözetilmeksizin işbu Beyannamede ilan olunan tekmil haklardan ve bütün hürriyetlerden istifade edebilir.",
        "vi": "Tất cả mọi người sinh ra đều được tự do và bình đẳng về nhân phẩm và quyền. Mọi con người đều được tạo hoá ban cho lý trí và lương tâm và cần phải đối xử với nhau trong tình bằng hữu. Mọi người đều được hưởng tất cả những quyền và tự do nêu trong Bản tuyên ngôn này.",
    }
    letters = "abcdefghijklmnopqrstuvwxyz"
    noise = {
        "symbols": " ".join(f"{w}%%%" for w in clean["fi"].split()),
        "letters": " ".join("".join(letters[(i * i * 7 + k * k * 3 + i * k * 5) % 26] for k in range(12)) for i in range(60)),
    }
    texts = spark.createDataFrame(list((clean | noise).items()), "doc_id string, text string")
    rows = fertility.with_verdict(fertility.text_figures(texts, tokenizer_file("piece_bpe_32k.model"))).collect()
    assert {r.doc_id for r in rows if r.kept} == set(clean)


def test_fingerprints(spark, odd):
    a, b = " ".join(f"w{i}" for i in range(3000)), " ".join(f"w{i}" for i in range(1500))
    row = spark.createDataFrame([(a, b)], "a string, b string").select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    near, held, size, joined = row.select(resemblance(F.col("a"), F.col("b")), containment(F.col("b"), F.col("a")), distinct_shingles(F.col("a")), merge(F.col("a"), F.col("b")) == F.col("a")).first()
    assert abs(near - 0.5) < 0.15 and held > 0.7 and abs(size / 2996 - 1) < 0.3 and joined
    assert [r[0] for r in odd.select(F.size(fingerprint(F.col("text")))).collect()] == [0, 0, 1, 1, 1, 1]


def test_quotes_link_replies(spark):
    # made-up conversation for the test
    rows = [
        (1, 0, "user", "First question\nin two lines"), (1, 1, "assistant", "Another topic"),
        (1, 2, "assistant", "> first  QUESTION\n> in two lines\nAn answer"),
        (1, 3, "user", ">> First question\n>> in two lines\n> An answer\n\nThanks"), (2, 0, None, None), (None, 1, "user", "> x"),
    ]
    found = {(r.conv_id, r.turn): (r.thread, r.reply_to, r.text) for r in format_threads(spark, spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert found[1, 2] == (0, 0, "An answer") and found[1, 3] == (0, 2, "Thanks") and found[1, 1] == (1, None, "Another topic")
    assert found[2, 0] == (0, None, "") and len(found) == 6


def test_quotes_take_the_latest_writer_and_deeper_levels(spark):
    # made-up turns; the last two lie in other blocks of turns than what they quote
    rows = [(1, 0, "Thanks"), (1, 1, "Why?"), (1, 2, "> Why?\nSo"), (1, 3, "Thanks"), (1, 4, "> Thanks\nWelcome"), (1, 5, "> Unknown\n\n>> So\nHm"),
            (1, 5000, "> thanks\nLate"), (1, 9000, "> Late\n>> Thanks\nLater")]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, text string").withColumn("role", F.lit("user"))
    found = {r.turn: r.reply_to for r in format_threads(spark, messages.union(messages.where("turn = 4"))).collect()}
    assert found == {0: None, 1: None, 2: 1, 3: None, 4: 3, 5: 2, 5000: 3, 9000: 5000}
    assert format_threads(spark, messages.limit(0)).collect() == []


def test_long_known_word_among_letters_set_apart():
    rare = "".join(chr(97 + (i * i + i // 7) % 26) for i in range(3000))  # made-up word
    known = {"you": -2.0, "are": -2.0, rare: -5.0}
    decoder = toxicity.Decoder(np.full((27, 27, 27), -1.4), known)
    began = time.monotonic()
    assert decoder.split("youare" * 250) == ["you", "are"] * 250
    assert decoder.split("you" + rare) == ["you", rare]
    assert time.monotonic() - began < 10


def test_toxicity_learns_from_every_labelled_text(spark):
    # Made-up texts; the insult is found only in those whose ids have the highest hashes.
    ids = spark.range(27_000).where(toxicity.fold("id", 5) != 0).orderBy(F.xxhash64("id"), "id").toPandas()["id"].tolist()
    rows = [(i, f"{i} {'grumblewort' if at >= 20_000 else 'plain'} words", int(at >= 20_000)) for at, i in enumerate(ids)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    assert model.score(pa.array(["grumblewort"]))[0] > 0.5 > model.score(pa.array(["plain"]))[0]


def test_long_clean_texts_hide_no_insult(spark):
    # Made-up texts for the test. Toxic ones hold an insult and slightly more of the common words than others, some of which are long.
    pick = np.random.default_rng(3)

    def text(toxic: bool) -> str:
        common = pick.permutation(400)[: pick.integers(5, 300)]
        words = [f"{chr(97 + i // 20)}{chr(97 + i % 20)}q" for i in common.tolist() if toxic or pick.random() < 0.7]
        return " ".join([*words, "dimwit"] if toxic else words)

    rows = [(i, text(i % 10 == 1), int(i % 10 == 1)) for i in range(6000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    assert len(model.weights) > 50
    right = (model.score(pa.array([r[1] for r in rows])) >= 0.5) == np.array([r[2] > 0 for r in rows])
    assert right.mean() > 0.99 and model.score(pa.array(["what a dimwit"]))[0] > 0.5


def test_telling_counts_equal_the_whole_binomial_tail():
    pick = np.random.default_rng(1)
    toxic, clean, forms = pick.integers(0, 60, 300), pick.integers(0, 2000, 300), pick.integers(1, 50, 300)
    n, share = toxic + clean, 0.01
    tail = np.array([sum(math.comb(m, k) * share**k * (1 - share) ** (m - k) for k in range(t, min(m, t + 120) + 1)) for t, m in zip(toxic.tolist(), n.tolist())])
    found = toxicity.telling(toxic, clean, forms, share)
    assert found.any() and not found.all() and tail[found].max() < tail[~found].min()
