from itertools import combinations

from studymart.marts.star import read_current
from studymart.matching.sites import group_sites
from studymart.matching.sponsors import group_sponsors
from studymart.model.tables import SITES, SPONSORS, STUDY_SITES
from tests import brute_force
from tests.support import links, staged, values


def test_sponsors_match_by_normalized_name_and_transitive_fuzzy_match(spark):
    # Synthetic names with deliberate misspellings.
    names = {
        "a": "Northfield University",
        "b": " NORTHFIELD-university.",
        "c": "Northfeld University",
        "d": "Northfeld Universiti",
        "e": "ABC Ltd",
        "f": "ABD Ltd",
        "g": "abc ltd",
        "h": "???",
        "i": "!!!",
        "j": "elevenchars",
        "k": "elevencharsx",
    }
    groups = values(group_sponsors(staged(spark, SPONSORS, *names.items())))
    group_keys = "aaaaefehijk"
    assert groups == [
        (key, group_key, names[group_key], group_keys.count(group_key))
        for key, group_key in zip(names, group_keys)
    ]


def test_sponsor_groups_match_brute_force_on_sample_data(spark, data_folders):
    (sponsors_df,) = read_current(spark, data_folders["sample"], SPONSORS)
    normalized_names = {
        key: "".join(
            char for char in name.lower() if char.isalpha() or char.isdecimal()
        )
        for key, name in values(sponsors_df, "sponsor_key", "sponsor_name")
    }
    matches = [
        (i, j)
        for (i, a), (j, b) in combinations(normalized_names.items(), 2)
        if a == b != ""
        or (min(len(a), len(b)) >= 12 and brute_force.within_one_edit(a, b))
    ]
    actual = values(group_sponsors(sponsors_df), "sponsor_key", "group_key")
    assert matches
    assert brute_force.group_by_label(actual) == brute_force.connected_components(
        normalized_names, matches
    )


def test_sites_merge_only_on_unambiguous_name_or_location_match(spark):
    # Synthetic records with deliberate misspellings and missing fields.
    lyon = ("Lyon", None, "69000", "France")
    brest = ("Brest", None, None, "France")
    metz = ("Metz", None, None, "France")
    records = [
        ("nord", "Hôpital Nord", *lyon, 45.75, 4.85),
        ("nord in capitals", "HOPITAL NORD.", *lyon),
        ("nord with a typo", "Hôpital Noord", *lyon),
        ("nord without a city", "Hôpital Nord", None, None, "69000-0100", "France"),
        (
            "nord by its point",
            "Hôpital Nord",
            "Lyons",
            None,
            None,
            None,
            45.7501,
            4.8501,
        ),
        ("nord of another city", "Hôpital Nord", "Nice", None, "06000", "France"),
        ("unit 4", "Cancer Centre, Unit 4", *lyon, 45.75, 4.85),
        ("unit 5", "Cancer Centre, Unit 5", *lyon, 45.75, 4.85),
        ("label among many", "Research Site", *lyon),
        ("only clinic", "Harbour Clinic", *brest),
        ("label beside one", "Research Site", *brest),
        ("unnamed beside one", None, *brest),
        ("other clinic", "Moselle Clinic", *metz),
        ("label listed apart", "Research Site", *metz),
        ("nowhere", None),
        ("nowhere either", ""),
        *(
            (f"label {i}", "Research Site", f"Town {i}", None, None, "Peru")
            for i in range(10)
        ),
    ]
    study_site_pairs = [
        ("one", "nord"),
        ("two", "label beside one"),
        ("three", "other clinic"),
        ("three", "label listed apart"),
    ]
    resolved_df = group_sites(
        staged(spark, SITES, *records), links(spark, STUDY_SITES, study_site_pairs)
    )

    assert values(resolved_df, "site_key") == sorted(record[0] for record in records)
    assert values(
        resolved_df.filter("facility_sites > 1"),
        "site_key",
        "facility_key",
        "matched_by",
    ) == [
        ("label beside one", "only clinic", "place"),
        ("nord", "nord", None),
        ("nord by its point", "nord", "name"),
        ("nord in capitals", "nord", "name"),
        ("nord with a typo", "nord", "name"),
        ("nord without a city", "nord", "name"),
        ("only clinic", "only clinic", None),
        ("unnamed beside one", "only clinic", "place"),
    ]


def test_does_not_merge_chain_branches_or_sites_across_same_named_cities(spark):
    # Synthetic facilities.
    missouri = ("Springfield", "Missouri", None, "US")
    massachusetts = ("Springfield", "Massachusetts", None, "US")
    records = [
        ("mercy in missouri", "Mercy Hospital", *missouri, 37.2, -93.3),
        ("mercy in missouri by its state", "MERCY HOSPITAL", *missouri),
        (
            "mercy in missouri by its point",
            "Mercy Hospital.",
            "Springfield",
            "MO",
            None,
            "US",
            37.21,
            -93.29,
        ),
        ("mercy in massachusetts", "Mercy  Hospital", *massachusetts, 42.1, -72.6),
        ("mercy in either", "Mercy-Hospital", "Springfield", None, None, "US"),
        (
            "hospital in the north",
            "Melo General Hospital",
            "Bezu",
            "North",
            None,
            "Peru",
            -5.0,
            -80.0,
        ),
        (
            "label in the south",
            "Research Site",
            "Bezu",
            "South",
            None,
            "Peru",
            -15.0,
            -72.0,
        ),
        ("unrelated", "Harbour Clinic", "Town 0", None, None, "Chile"),
        *(
            (f"branch {i}", "Andes Dialysis", f"Town {i}", None, None, "Chile")
            for i in range(12)
        ),
    ]
    resolved_df = group_sites(
        staged(spark, SITES, *records), links(spark, STUDY_SITES, [])
    )
    assert values(
        resolved_df.filter("site_key != facility_key"), "site_key", "facility_key"
    ) == [
        ("mercy in missouri by its point", "mercy in missouri"),
        ("mercy in missouri by its state", "mercy in missouri"),
    ]
