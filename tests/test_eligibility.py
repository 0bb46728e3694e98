from studymart.analytics.eligibility import summarize_criteria_usage
from studymart.model.tables import STUDIES
from tests.support import staged, values


def test_counts_criteria_by_section_heading(spark):
    criteria_by_status = {
        "COMPLETED": "Inclusion Criteria:\n\n* Signed consent\n* Signed  CONSENT \n\nExclusion Criteria:\n\n* Fever",
        "TERMINATED": (
            "Key exclusion criteria\r\n 1. Fever\r\n2) Meets no inclusion criteria\r\nINCLUSION CRITERIA\r\n- Fever"
        ),
        "RECRUITING": "• Adults\nProse, 1. not a list\n*\n"
        + "filler\n" * 20_000
        + "Exclusion Criteria:\n* Fever",
        "UNKNOWN": None,
    }
    rows = (
        {"study_key": key, "overall_status": key, "eligibility_criteria": text}
        for key, text in criteria_by_status.items()
    )
    assert values(summarize_criteria_usage(staged(spark, STUDIES, *rows))) == [
        (None, "adults prose, 1. not a list", 1, 0, None),
        (None, " ".join(["filler"] * 20_000), 1, 0, None),
        ("exclusion", "fever", 3, 2, 0.5),
        ("exclusion", "meets no inclusion criteria", 1, 1, 1.0),
        ("inclusion", "fever", 1, 1, 1.0),
        ("inclusion", "signed consent", 1, 1, 0.0),
    ]


def test_does_not_split_multiline_items_or_prose(spark):
    criteria_texts = [
        "Exclusion Criteria:\n* History of\n  stroke\n* History of\n  asthma",
        "Inclusion Criteria: adults with asthma. Key exclusion criteria: smokers\n\nThose who cannot\ntravel",
    ]
    rows = (
        {"study_key": text, "eligibility_criteria": text} for text in criteria_texts
    )
    assert values(
        summarize_criteria_usage(staged(spark, STUDIES, *rows)),
        "kind",
        "criterion",
        "studies",
    ) == [
        ("exclusion", "history of asthma", 1),
        ("exclusion", "history of stroke", 1),
        ("exclusion", "smokers", 1),
        ("exclusion", "those who cannot travel", 1),
        ("inclusion", "adults with asthma.", 1),
    ]
