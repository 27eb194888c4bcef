import random
import re

from clickloom.llm import jobs
from clickloom.llm.license_texts import LICENSE_TEMPLATES
from clickloom.llm.licenses import scan_licenses
from clickloom.llm.statements import load_corpus_sql
from tests.compare import assert_matches_sql
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    generate_text,
    make_dirty_docs_df,
)


def test_report_matches_sql(spark, sample_dir):
    report = jobs.license_report(spark, sample_dir)
    assert assert_matches_sql(
        report.drop("labels", "score", "n_matches"),
        load_corpus_sql("license_phrases"),
        sample_dir,
    )


def test_candidate_filters_have_no_false_negatives(spark):
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(30)]
    templates = [
        (f"t{size}", " ".join(rng.sample(vocabulary, size)))
        for size in (1, 3, 5, 7, 10)
    ]
    texts = {
        n: " ".join(rng.choices(vocabulary, range(1, 31), k=rng.randrange(70)))
        for n in range(200)
    }

    def brute_force_matches(words):
        for start in range(0, max(len(words) - 10, 1), 10):
            for label, text in sorted(templates):
                template_words = set(text.split())
                if 100 * (
                    overlap := len(template_words & set(words[start : start + 20]))
                ) >= 60 * len(template_words):
                    yield start, label, overlap / len(template_words)

    result = scan_licenses(
        make_docs_df(spark, texts), templates, phrases=(), percent=60
    )
    assert collect_by_id(result, "matches") == {
        n: (list(brute_force_matches(text.split())),) for n, text in texts.items()
    }


def test_handles_edge_cases_phrases_and_modified_notices(spark):
    bsd = re.sub(
        r"\s",
        "\n * ",
        dict(LICENSE_TEMPLATES)["bsd"].replace("permitted", "allowed").upper(),
    )
    notices = {
        20: "MIT-License, then an apache\nLICENSE and a mit license",
        21: f"{generate_text(1, 3000)} {bsd} {generate_text(2, 100)}",
        22: "GNU Lesser General Public License",
        23: "submit license; émit license; MİT license",
    }
    result = scan_licenses(make_dirty_docs_df(spark, EDGE_CASE_TEXTS | notices))
    assert collect_by_id(
        result, "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    ) == {
        **dict.fromkeys([*EDGE_CASE_TEXTS, 23], (0, None, None, "", "", 0.0)),
        20: (3, 0, 8, "apache,mit", "apache,mit", 1.0),
        21: (0, None, None, "", "bsd", 18 / 19),
        22: (1, 2, 2, "gpl", "gpl,lgpl", 1.0),
    }


def test_handles_empty_input(spark):
    assert scan_licenses(make_docs_df(spark, {})).collect() == []
