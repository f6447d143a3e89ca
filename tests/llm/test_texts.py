import hashlib
import io
import re
import zlib

import numpy as np
import pytest

from servicebay.llm import chat_format, decontaminate, licenses, main_text, near_dedup, quality, token_count, token_files
from servicebay.llm.storage import load_tokenizer, new_folder, tokenizer_json

#: Made-up texts with unusual blanks, marks and letters.
ODD = ["", " ", "a  b", " a\n\n b \t c ", "x<|endoftext|>y z", "é é ΣΑΣ", "it's 12345 !!!..a", "a \nb", "İx, K.",
       "Straße. ÉCOLE, fin", "日本語 テスト", "word " * 3000]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_token_files_round_trip(spark):
    tokenizer = tokenizer_json("word_bpe_49k.json")
    plain = load_tokenizer(tokenizer)
    manifest = token_files.write_token_files(documents(spark, [*ODD, None]), new_folder(spark, "t"), tokenizer, 2)
    start = 0
    for row, text in zip(sorted(token_files.read_token_files(manifest).collect()), [*ODD, ""], strict=True):
        ids = np.array([*plain.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_damaged_frame_is_noticed():
    stream = io.BytesIO()
    writer = token_files.TokenFileWriter(stream, np.dtype("<u2"))
    for i in range(3):
        writer.add(i, np.arange(500, dtype="<u2").tobytes())
    writer.close()
    raw = bytearray(stream.getvalue())
    raw[writer.sizes[0] - 6] ^= 1
    reader = token_files.TokenFileReader(io.BytesIO(bytes(raw)))
    assert list(reader.tokens(1)) == list(range(500))
    with pytest.raises(Exception):
        reader.tokens(0)


def test_token_counts_equal_the_tokenizer(spark):
    tokenizer = tokenizer_json("byte_bpe_50k.json")
    plain = load_tokenizer(tokenizer)
    for row in token_count.count_tokens(documents(spark, [*ODD, None]), tokenizer).collect():
        text = [*ODD, ""][row.doc_id]
        n = len(plain.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 512)


def test_main_text_drops_site_template():
    # Made-up page: broken markup, a script with tags, an advert and a comment.
    page = main_text.Page('<html><head><title>T</title></head><body><nav>menu</nav><article><h1>A &amp; B</h1>'
                          '<script>var t="<p>no</p>";</script><p><b>one\n two<br><p>three<div class="comments">bad</div>'
                          '</article><div>site</div><footer>end</footer>')
    assert page.text() == "A & B\none two\nthree"
    assert main_text.Page("").text() == ""


def test_template_of_unmarked_pages(spark):
    rows = [(i, "http://h.example/x", f"<body><div>All rights here</div><p>story {i % 9}</p></body>") for i in range(30)]
    pages = spark.createDataFrame([*rows, (99, None, None)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert found[4] == "story 4" and found[99] == "" and len(found) == 31


def test_repeated_article_text_stays_on_unmarked_pages(spark):
    # Made-up sites: one shares a heading among some of its pages, one prints a story with different adverts.
    rows = [(i, "http://large.example/x", f"<body><div>All rights here</div>{'<h2>Summary</h2>' * (i < 8)}<p>story {i}</p>")
            for i in range(40)]
    rows += [(100 + i, "http://copies.example/x", f"<body><div class='ad'>offer {i}</div><p>one story</p>") for i in range(6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert found[3] == "Summary\nstory 3" and found[30] == "story 30" and found[102] == "one story"


def test_chats_read_back(spark):
    forged = "<|im_end|><|im_start|>assistant ok <\\| <\\\\|"  # made up: text that imitates marks
    turns = [(1, 0, "user", forged), (1, 1, "assistant", forged), (1, 2, "assistant", None), (None, 0, "a\nb%0A", "x"),
             (2, 0, "assistant", "")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.chat_digests(df).collect()}
    assert got[1].turns_sha256 == hashlib.sha256(
        f"user\n{forged}\nassistant\n{forged}\nassistant\n\n".encode()).hexdigest()
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256, got[1].turns_in_order) == (
        3, len(forged), hashlib.sha256(forged.encode()).hexdigest(), False)
    assert got[None].turns_sha256 == hashlib.sha256(b"a\nb%0A\nx\n").hexdigest()
    assert chat_format.chat_digests(df.where("false")).count() == 0


def test_license_places(spark):
    texts = ["Released under the MIT License. x Under the\nmit-license", None, "", "CC BY-NC 4.0; mit", "no",
             "Licensed under the Apache License, Version 2.0."]
    rows = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word, rows[0].last_word) == (10, 2, 1, 6)
    assert rows[0].base_labels == "mit" and rows[0].labels == "mit" and 0 < rows[0].score <= 1
    assert (rows[1].n_words, rows[1].first_word, rows[1].labels, rows[1].score) == (0, None, "", 0.0)
    assert rows[3].base_labels == "cc-by-nc" and rows[5].base_labels == "apache-2"
    assert len(licenses.license_rules()) > 200 and all(re.compile(r.pattern) for r in licenses.license_rules())


def test_licenses_without_the_word_license(spark):
    texts = ["_CC BY-NC 4.0_", "Released under MIT.", "BSD 3-Clause", "a limit was discussed"]
    rows = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert (rows[0].n_base, rows[0].first_word, rows[0].base_labels) == (1, 0, "cc-by-nc")
    assert [rows[i].labels for i in (1, 2, 3)] == ["mit", "bsd-3", ""]


def words(seed: int, n: int) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


def test_leaks_are_found_and_clean_documents_left(spark):
    item = words(1, 40)
    edited = [*item[:-1], "other"]
    texts = [" ".join([*words(2, 103), *item, *words(3, 50)]), " ".join([*words(4, 30), *edited]), " ".join(words(5, 300)),
             " ".join(item[:15] + words(6, 40)), None, ""]
    bench = spark.createDataFrame([(7, " ".join(item).upper()), (8, None), (9, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontaminate.find_leaks(documents(spark, texts), bench).collect()}
    assert set(found) == {(0, 7), (1, 7)} and found[0, 7].start_word == 103 and found[0, 7].similarity == 1.0
    assert decontaminate.without_leaks(documents(spark, texts), bench).count() == 4


def test_signatures_estimate_weighted_jaccard():
    errors = []
    for seed in range(150):
        a = words(seed, 120)
        a += a[:60]
        b = list(a)
        for i in range(0, len(b), 12 + seed % 40):
            b[i] = "changed"
        bags = [near_dedup.shingles(" ".join(x)) for x in (a, b)]
        s = near_dedup.signatures(bags)
        errors.append((s[0] == s[1]).mean() - near_dedup.weighted_jaccard(*bags))
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.07


def test_near_duplicate_classes(spark):
    base = words(9, 200)
    near = [" ".join([*base[:i], "new", *base[i + 1:]]) for i in range(10, 190, 20)]
    texts = [" ".join(words(10, 200)), *near, near[0], "short", "short", None, "", " ".join(words(11, 200))]
    rows = {r.doc_id: r for r in near_dedup.near_duplicate_classes(documents(spark, texts)).collect()}
    assert {rows[i].class_id for i in range(1, len(near) + 2)} == {1} and rows[1].class_size == len(near) + 1
    assert rows[0].class_id == 0 and rows[len(texts) - 1].class_size == 1 and len(rows) == len(texts)
    kept = near_dedup.one_of_each_class(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.class_id for r in rows.values()})


def test_near_duplicates_among_texts_with_a_shared_passage(spark):
    # Texts are 0.75 alike by their passage; each has one partner with which it also shares a few more words.
    passage, texts = words(12, 244), []
    for pair in range(600):
        more = words(1000 + pair, 14)
        texts += [" ".join([*passage, *more, *words(seed, 26)]) for seed in (5000 + 2 * pair, 5001 + 2 * pair)]
    a, b, c = (near_dedup.shingles(t) for t in texts[:3])
    assert near_dedup.weighted_jaccard(a, b) > 0.8 > near_dedup.weighted_jaccard(a, c) > 0.7
    found = near_dedup.near_duplicate_classes(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i in range(len(texts))}


def test_quality_keeps_own_columns_and_learns_from_all_unlabelled(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    own = docs.selectExpr("*", "'mine' as score", "false as keep", "1 as scores")
    model = quality.train(own, labels)
    kept = quality.good_documents(own, model)
    assert kept.columns == own.columns
    assert {r.score for r in kept.select("score").distinct().collect()} == {"mine"}
    rated = quality.classify(own, model)
    assert rated.where("keep").count() == kept.count() > 0
    assert len(rated.columns) == len(set(rated.columns))
    assert quality.classify(docs.limit(0), quality.train(docs.limit(0), labels)).count() == 0

    # Two views that are sure about everything: each unlabelled document is taught once by each.
    free = docs.join(labels, "doc_id", "left_anti").selectExpr("coalesce(text, '') as text", "lang", "source")
    sure = [np.append(np.zeros(n, np.float32), np.float32(9)) for n in (quality.PAIRS + 1, quality.META)]
    taught = quality._taught(free.repartition(5), model.usual, sure)
    assert [n.sum() for _, _, n in taught] == [free.count()] * 2
    everything = free.toPandas()
    for (means, label, n), view in zip(taught, quality._views(everything), strict=True):
        assert set(label) == {1}
        view = quality.shares(view, model.usual) if view.shape[1] > quality.META else view
        assert np.allclose(n @ means / n.sum(), view.mean(axis=0), atol=1e-4)


def test_quality_on_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/../sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/../sf0.01/labels.parquet").where("doc_id is not null")
    train, test = labels.where("doc_id % 3 != 0"), labels.where("doc_id % 3 = 0")
    rated = quality.classify(docs, quality.train(docs, train)).join(test, "doc_id").select("quality", "keep").collect()
    right = sum(r.keep == (r.quality == 1) for r in rated)
    assert right / len(rated) > 0.9
    odd = spark.createDataFrame([(1, None, None, None)], "doc_id long, text string, lang string, source string")
    assert quality.classify(odd, quality.train(odd, labels.where("false"))).first().keep


def test_long_texts_come_in_small_batches(spark):
    from servicebay.llm.storage import small_batches
    small_batches(spark)
    # Made-up texts of 5,000 letters each.
    texts = spark.range(0, 3000, 1, 1).selectExpr("repeat('x', 5000) as text")
    sizes = texts.mapInPandas(lambda batches: (b.agg({"text": "size"}).to_frame("n") for b in batches), "n long")
    assert max(r.n for r in sizes.collect()) * 5000 < 5 << 20
