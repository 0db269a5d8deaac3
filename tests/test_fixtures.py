"""Hand-built rows for the rules that are easy to get wrong.

All rows here are made up for the tests.
"""

import datetime as dt

from wardbook.plans import billing, inpatient, morbidity, observations, orders, visits
from wardbook.sources.model import Model, schema_of

D = dt.datetime


def frame(spark, table, rows):
    schema = schema_of(table)
    full = []
    for r in rows:
        full.append(tuple(r.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def concept(cid, name, cls="Misc", datatype="N/A", members=(), short=None, extra=()):
    names = [{"name": name, "concept_name_type": "FULLY_SPECIFIED", "locale": "en", "locale_preferred": True, "voided": False}]
    if short:
        names.append({"name": short, "concept_name_type": "SHORT", "locale": "en", "locale_preferred": False, "voided": False})
    names.extend(extra)
    return {"concept_id": cid, "class_name": cls, "datatype": datatype, "retired": False, "names": names,
            "set_members": list(members)}


def test_order_line_tags(spark):
    lines = [
        {"line_id": 1, "display_name": "a", "qty_invoiced": 0.0, "qty_to_invoice": 5.0, "external_order_id": "x"},
        {"line_id": 2, "display_name": "b", "qty_invoiced": 2.0, "qty_to_invoice": 3.0, "external_order_id": "x"},
        {"line_id": 3, "display_name": "c", "qty_invoiced": 5.0, "qty_to_invoice": 0.0, "external_order_id": "x"},
        {"line_id": 4, "display_name": "d", "qty_invoiced": 5.0, "qty_to_invoice": -1.0, "external_order_id": "x"},
        {"line_id": 5, "display_name": "e", "qty_invoiced": None, "qty_to_invoice": None, "external_order_id": None},
    ]
    order = {"erp_order_id": 1, "name": "SO1", "date_order": D(2024, 1, 1), "partner_uuid": "p", "state": "sale",
             "external_order_id": "ext", "order_lines": lines}
    m = Model.of(spark, erp_order=frame(spark, "erp_order", [order, order]))
    tags = {r.line_id: r.tags for r in billing.tag_order_lines(m).collect()}
    assert tags == {
        1: ["ORDER", "NON_INVOICED"],
        2: ["ORDER", "PARTIALLY_INVOICED"],
        3: ["ORDER", "FULLY_INVOICED"],
        4: ["ORDER", "FULLY_INVOICED"],
        5: ["ORDER"],
    }


def test_invoice_tags_and_order_link(spark):
    order = {"erp_order_id": 1, "name": "SO1", "date_order": D(2024, 1, 1), "partner_uuid": "p", "state": "sale",
             "external_order_id": "ext-1", "order_lines": []}
    inv = {"erp_invoice_id": 9, "number": "INV9", "type": "out_invoice", "state": "open", "date": dt.date(2024, 1, 1),
           "date_due": dt.date(2024, 1, 5), "partner_uuid": "p",
           "invoice_lines": [{"line_id": 1, "display_name": "x", "origin": "SO1"},
                             {"line_id": 2, "display_name": "y", "origin": None}]}
    refund = dict(inv, erp_invoice_id=10, number="R1", type="out_refund")
    m = Model.of(spark, erp_order=frame(spark, "erp_order", [order]), erp_invoice=frame(spark, "erp_invoice", [inv, refund]))
    rows = {r.line_id: r for r in billing.tag_invoice_lines(m, "2024-01-20").collect()}
    assert set(rows) == {1, 2}
    assert rows[1].tags == ["INVOICE", "NOT_PAID", "OVERDUE"] and rows[1].external_order_id == "ext-1"
    assert rows[2].external_order_id == ""
    approved = {r.line_id: r.approved for r in billing.approve_billing_lines(m, "2024-01-20").where("kind = 'INVOICE'").collect()}
    assert approved == {1: False, 2: False}
    assert all(billing.approve_billing_lines(m, "2024-01-02").where("kind = 'INVOICE'").toPandas().approved)


def test_dose_labels(spark):
    cs = [
        concept(1, "Immunization record", "ConvSet"), concept(2, "Vaccine", "Question", "Coded"),
        concept(3, "Vaccine sequence", "Question", "Numeric"), concept(4, "Vaccination date", "Question", "Datetime"),
        concept(5, "BCG vaccine"),
    ]
    obs = []
    oid = 100
    for seq in (1, 2, 11):
        parent = oid
        obs.append({"obs_id": parent, "person_id": 7, "encounter_id": 1, "concept_id": 1, "obs_datetime": D(2024, 1, seq),
                    "date_created": D(2024, 1, seq), "voided": False})
        obs.append({"obs_id": parent + 1, "person_id": 7, "encounter_id": 1, "concept_id": 2, "obs_group_id": parent,
                    "value_coded": 5, "obs_datetime": D(2024, 1, seq), "date_created": D(2024, 1, seq), "voided": False})
        obs.append({"obs_id": parent + 2, "person_id": 7, "encounter_id": 1, "concept_id": 3, "obs_group_id": parent,
                    "value_numeric": float(seq), "obs_datetime": D(2024, 1, seq), "date_created": D(2024, 1, seq), "voided": False})
        oid += 10
    m = Model.of(spark, concept=frame(spark, "concept", cs), obs=frame(spark, "obs", obs))
    (row,) = observations.latest_vaccinations(m).collect()
    assert (row.vaccine, row.sequence, row.dose_label) == ("BCG vaccine", 11, "Booster 1")
    (hist,) = observations.vaccination_history(m).collect()
    assert [d.sequence for d in hist.doses] == [11, 2, 1]


def test_discharge_at_the_cutoff_counts_in_neither(spark):
    rows = [
        {"encounter_id": i, "patient_id": i, "encounter_type": "DISCHARGE", "encounter_datetime": t,
         "date_created": t, "voided": v, "void_reason": r, "location": "x"}
        for i, t, v, r in [
            (1, D(2024, 3, 1, 10, 59, 59), False, None),
            (2, D(2024, 3, 1, 11, 0, 0), False, None),
            (3, D(2024, 3, 1, 11, 0, 1), False, None),
            (4, D(2024, 3, 2, 9, 0), True, "Undo Discharge"),
            (5, D(2024, 3, 2, 9, 0), True, "Entered in error"),
        ]
    ]
    m = Model.of(spark, encounter=frame(spark, "encounter", rows))
    (r,) = inpatient.discharge_timing(m, "2024-03-01", "2024-03-31").collect()
    assert (r.before_cutoff, r.after_cutoff) == (2, 1)


def test_discontinue_without_pointer_cancels_nothing(spark):
    def o(oid, action, prev=None, voided=False):
        return {"order_id": oid, "uuid": f"u{oid}", "patient_id": 1, "encounter_id": 1, "concept_id": 9,
                "order_type": "Radiology Order", "order_action": action, "previous_order_id": prev, "urgency": "ROUTINE",
                "care_setting": "OPD", "date_created": D(2024, 3, oid), "date_activated": D(2024, 3, oid), "voided": voided}

    rows = [o(1, "NEW"), o(2, "NEW"), o(3, "DISCONTINUE", 1), o(4, "DISCONTINUE", None), o(5, "NEW"),
            o(6, "DISCONTINUE", 5, voided=True)]
    m = Model.of(spark, clinical_order=frame(spark, "clinical_order", rows))
    assert sorted(r.order_id for r in orders.active_order_list(m).collect()) == [2, 5]


def test_total_rows_survive_empty_periods(spark):
    v = [{"visit_id": 1, "uuid": "v", "patient_id": 1, "visit_type": "IPD", "date_started": D(2024, 1, 1),
          "location": "x", "voided": False, "attributes": []}]
    m = Model.of(spark, visit=frame(spark, "visit", v))
    rows = {r.visit: (r.visit_count, r.ordering) for r in visits.visit_counts(m, "2023-01-01", "2023-12-31").collect()}
    assert rows == {"Total OPD": (0, 8)}
    cs = [concept(1, "X-ray film size", "Question", "Coded")]
    m2 = Model.of(spark, concept=frame(spark, "concept", cs), obs=frame(spark, "obs", []))
    assert [tuple(r) for r in orders.xray_film_usage(m2, "2024-01-01", "2024-01-31").collect()] == [("Total", 0, 4)]


def test_confirmed_diagnosis_rules(spark):
    cs = [
        concept(1, "Visit Diagnoses", "ConvSet"), concept(2, "Coded Diagnosis", "Question", "Coded",
                                                          extra=[{"name": "  coded diagnosis ", "concept_name_type": None,
                                                                  "locale": "en", "locale_preferred": False, "voided": False}]),
        concept(3, "Diagnosis Certainty", "Question", "Coded"), concept(4, "Diagnosis Status", "Question", "Coded"),
        concept(5, "Confirmed"), concept(6, "Ruled Out Diagnosis"), concept(7, "Fever", "Diagnosis"),
        concept(8, "Presumed"),
    ]

    def group(gid, certainty, status=None, voided_parent=False):
        rows = [{"obs_id": gid, "person_id": 1, "encounter_id": 1, "concept_id": 1, "obs_datetime": D(2024, 1, 1),
                 "date_created": D(2024, 1, 1), "voided": voided_parent},
                {"obs_id": gid + 1, "person_id": 1, "encounter_id": 1, "concept_id": 2, "obs_group_id": gid,
                 "value_coded": 7, "obs_datetime": D(2024, 1, 1), "date_created": D(2024, 1, 1), "voided": False},
                {"obs_id": gid + 2, "person_id": 1, "encounter_id": 1, "concept_id": 3, "obs_group_id": gid,
                 "value_coded": certainty, "obs_datetime": D(2024, 1, 1), "date_created": D(2024, 1, 1), "voided": False}]
        if status:
            rows.append({"obs_id": gid + 3, "person_id": 1, "encounter_id": 1, "concept_id": 4, "obs_group_id": gid,
                         "value_coded": status, "obs_datetime": D(2024, 1, 1), "date_created": D(2024, 1, 1), "voided": False})
        return rows

    obs = group(10, 5) + group(10, 5) + group(20, 8) + group(30, 5, status=6) + group(40, 5, voided_parent=True)
    m = Model.of(spark, concept=frame(spark, "concept", cs), obs=frame(spark, "obs", obs))
    got = [(r.obs_id, r.diagnosis) for r in morbidity.confirmed_diagnoses(m).collect()]
    assert got == [(11, "Fever")]
    listed = {r.obs_id: (r.certainty, r.ruled_out) for r in morbidity.diagnosis_list(m).collect()}
    assert listed == {11: ("Confirmed", False), 21: ("Presumed", False), 31: ("Confirmed", True)}


def test_legacy_overdue_compares_days_of_month(spark):
    inv = {"erp_invoice_id": 9, "number": "INV9", "type": "out_invoice", "state": "open", "date": dt.date(2024, 1, 1),
           "date_due": dt.date(2024, 1, 25), "partner_uuid": "p",
           "invoice_lines": [{"line_id": 1, "display_name": "x", "origin": None}]}
    early = dict(inv, erp_invoice_id=10, number="INV10", date_due=dt.date(2024, 3, 5),
                 invoice_lines=[{"line_id": 2, "display_name": "y", "origin": None}])
    m = Model.of(spark, erp_order=frame(spark, "erp_order", []), erp_invoice=frame(spark, "erp_invoice", [inv, early]))
    fixed = {r.line_id: r.tags[2] for r in billing.tag_invoice_lines(m, "2024-02-20").collect()}
    legacy = {r.line_id: r.tags[2] for r in billing.tag_invoice_lines(m, "2024-02-20", legacy=True).collect()}
    assert fixed == {1: "OVERDUE", 2: "NOT_OVERDUE"}
    assert legacy == {1: "OVERDUE", 2: "NOT_OVERDUE"}
    assert {r.line_id: r.tags[2] for r in billing.tag_invoice_lines(m, "2024-02-26", legacy=True).collect()} == {
        1: "NOT_OVERDUE", 2: "NOT_OVERDUE"}
    assert {r.line_id: r.tags[2] for r in billing.tag_invoice_lines(m, "2024-02-03", legacy=True).collect()} == {
        1: "OVERDUE", 2: "OVERDUE"}


def test_legacy_ultrasound_counts_every_action(spark):
    cs = [concept(1, "USG", "ConvSet", members=[2]), concept(2, "Abdomen ultrasound", "Radiology", short="USG Abdomen")]

    def o(oid, action):
        return {"order_id": oid, "uuid": f"u{oid}", "patient_id": 1, "encounter_id": 1, "concept_id": 2,
                "order_type": "USG Order", "order_action": action, "urgency": "ROUTINE", "care_setting": "OPD",
                "date_created": D(2024, 3, oid), "date_activated": D(2024, 3, oid), "voided": False}

    m = Model.of(spark, concept=frame(spark, "concept", cs), clinical_order=frame(spark, "clinical_order", [o(1, "NEW"), o(2, "REVISE")]),
                 encounter=frame(spark, "encounter", []), visit=frame(spark, "visit", []))
    fixed = {r.test: r.total for r in orders.ultrasound_cases(m, "2024-03-01", "2024-03-31").collect()}
    legacy = {r.test: r.total for r in orders.ultrasound_cases(m, "2024-03-01", "2024-03-31", legacy=True).collect()}
    assert fixed == {"USG Abdomen": 1, "Total": 1}
    assert legacy == {"USG Abdomen": 2, "Total": 2}


def test_legacy_chronic_register_keeps_completed_out_and_voided_in(spark, sf001):
    from wardbook.plans import registers

    m = Model(spark, sf001)
    (fixed,) = registers.ncd_summary(m, "2022-01-01", "2024-12-31").collect()
    (legacy,) = registers.ncd_summary(m, "2022-01-01", "2024-12-31", legacy=True).collect()
    assert legacy.diabetes_patients <= fixed.diabetes_patients
    assert legacy.diabetes_followups_m + legacy.diabetes_followups_f >= fixed.diabetes_followups_m + fixed.diabetes_followups_f
    assert legacy.diabetes_new == fixed.diabetes_new


def test_census_carries_over_open_admissions_and_counts_undone_discharges(spark):
    def enc(eid, pid, etype, t, voided=False, reason=None, voided_at=None):
        return {"encounter_id": eid, "patient_id": pid, "encounter_type": etype, "encounter_datetime": t,
                "date_created": t, "voided": voided, "void_reason": reason, "date_voided": voided_at, "location": "x"}

    rows = [
        enc(1, 1, "ADMISSION", D(2024, 2, 10)),  # still in at the start: carried over
        enc(2, 2, "ADMISSION", D(2024, 2, 10)), enc(3, 2, "DISCHARGE", D(2024, 2, 20)),  # left before the start
        enc(4, 3, "ADMISSION", D(2024, 2, 25)), enc(5, 3, "DISCHARGE", D(2024, 3, 5)),  # left during the period
        enc(6, 4, "DISCHARGE", D(2024, 2, 1)), enc(7, 4, "ADMISSION", D(2024, 2, 15)),  # discharge before the admission
        enc(8, 5, "ADMISSION", D(2024, 3, 2)),
        enc(9, 5, "DISCHARGE", D(2024, 3, 8), voided=True, reason=" undo discharge ", voided_at=D(2024, 3, 9)),
        enc(10, 6, "admission", D(2024, 3, 3), voided=True, reason="Entered in error", voided_at=D(2024, 3, 3)),
    ]
    m = Model.of(
        spark,
        encounter=frame(spark, "encounter", rows),
        concept=frame(spark, "concept", []),
        obs=frame(spark, "obs", []),
        person=frame(spark, "person", []),
    )
    (r,) = inpatient.daily_census(m, "2024-03-01", "2024-03-31").collect()
    assert (r.previous, r.admissions, r.discharges) == (3, 2, 2)
    assert r.total == 3 + 2 - 2


def test_treatment_chart_weekdays_and_stops(spark):
    visit = {"visit_id": 1, "uuid": "v1", "patient_id": 1, "visit_type": "IPD", "date_started": D(2024, 3, 4, 9),
             "date_stopped": D(2024, 3, 7, 9), "location": "ward", "voided": False, "attributes": []}
    enc = {"encounter_id": 1, "visit_id": 1, "patient_id": 1, "encounter_type": "ADMISSION",
           "encounter_datetime": D(2024, 3, 4, 9), "date_created": D(2024, 3, 4, 9), "voided": False, "location": "ward"}

    def drug(oid, name, freq, start, stop=None):
        return {"order_id": oid, "uuid": f"o{oid}", "patient_id": 1, "encounter_id": 1, "concept_id": 9,
                "order_type": "Drug Order", "order_action": "NEW", "urgency": "ROUTINE", "care_setting": "IPD",
                "date_created": start, "date_activated": start, "date_stopped": stop, "voided": False,
                "drug_order": {"drug": name, "frequency": freq, "dose": 1.0}}

    orders_rows = [
        drug(1, "Weekly", "Monday, Thursday", D(2024, 3, 4)),  # 2024-03-04 is a Monday
        drug(2, "Daily", "Once a day", D(2024, 3, 4), stop=D(2024, 3, 5, 12)),
    ]
    m = Model.of(spark, visit=frame(spark, "visit", [visit]), encounter=frame(spark, "encounter", [enc]),
                 clinical_order=frame(spark, "clinical_order", orders_rows))
    got = {(r.day.isoformat(), r.drug): r.status for r in orders.treatment_chart(m, as_of="2025-01-01").collect()}
    assert got == {
        ("2024-03-04", "Weekly"): "active", ("2024-03-04", "Daily"): "active",
        ("2024-03-05", "Weekly"): "inactive", ("2024-03-05", "Daily"): "stopped",
        ("2024-03-07", "Weekly"): "active", ("2024-03-07", "Daily"): "inactive",
    }


def test_occupancy_series_removes_lost_beds(spark):
    beds = [
        {"bed_id": 1, "bed_number": "A", "room": "r", "ward": "w", "ward_location_id": 1,
         "tags": [{"tag": "Lost", "date_created": D(2024, 2, 10), "date_stopped": D(2024, 2, 20)}]},
        {"bed_id": 2, "bed_number": "B", "room": "r", "ward": "w", "ward_location_id": 1,
         "tags": [{"tag": "Reserved", "date_created": D(2024, 2, 1), "date_stopped": None}]},
    ]
    visit = {"visit_id": 1, "uuid": "v1", "patient_id": 1, "visit_type": "Hospital", "date_started": D(2024, 1, 30, 8),
             "date_stopped": D(2024, 2, 3, 8), "location": "ward", "voided": False, "attributes": []}
    m = Model.of(spark, bed=frame(spark, "bed", beds), visit=frame(spark, "visit", [visit]))
    got = {r.month.isoformat(): (r.occupied_days, r.capacity_days) for r in
           inpatient.bed_occupancy_series(m, "2024-01-01", "2024-02-01").collect()}
    assert got == {"2024-01-01": (2, 62), "2024-02-01": (2, 2 * 29 - 10)}


def _drug_order(oid, drug, start, stop=None, form=None, f=None, **extra):
    do = {"drug": drug, "drug_form": form, "frequency_per_day": f, "dose": 1.0}
    do.update(extra)
    return {"order_id": oid, "uuid": f"o{oid}", "patient_id": 1, "encounter_id": 1, "concept_id": 9,
            "order_type": "Drug Order", "order_action": "NEW", "urgency": "ROUTINE", "care_setting": "OPD",
            "date_created": start, "date_activated": start, "date_stopped": stop, "voided": False, "drug_order": do}


def test_regimens_merge_back_to_back_and_stay_open(spark):
    rows = [
        _drug_order(1, "A", D(2024, 1, 1), stop=D(2024, 1, 10)),
        _drug_order(2, "A", D(2024, 1, 11), stop=D(2024, 1, 20)),  # starts the day after: same regimen
        _drug_order(3, "A", D(2024, 1, 25), stop=D(2024, 1, 30)),  # a gap: new regimen
        _drug_order(4, "A", D(2024, 1, 28)),  # open: keeps the regimen open
        _drug_order(5, "B", D(2024, 1, 5), stop=D(2024, 1, 6)),
    ]
    m = Model.of(spark, clinical_order=frame(spark, "clinical_order", rows))
    got = sorted((r.drug, r.regimen_start.isoformat(), r.regimen_end and r.regimen_end.isoformat(), r.orders)
                 for r in orders.merge_continuous_regimens(m).collect())
    assert got == [("A", "2024-01-01", "2024-01-20", 2), ("A", "2024-01-25", None, 2), ("B", "2024-01-05", "2024-01-06", 1)]


def test_drug_defaults_by_form_and_frequency(spark):
    rows = [
        _drug_order(1, "a", D(2024, 1, 1), form="Tablet", f=2.0),
        _drug_order(2, "b", D(2024, 1, 1), form="Cream", f=1 / 7),
        _drug_order(3, "c", D(2024, 1, 1), form="Syrup", f=1 / 30),
        _drug_order(4, "d", D(2024, 1, 1), form="Infusion", f=6.0, route="Intravenous", instructions="Slowly"),
    ]
    m = Model.of(spark, clinical_order=frame(spark, "clinical_order", rows))
    got = {r.order_id: (r.dose_units, r.route, r.duration_units, r.instructions) for r in orders.fill_drug_defaults(m).collect()}
    assert got == {
        1: ("Tablet(s)", "Oral", "Day(s)", "As directed"),
        2: (None, "Topical", "Week(s)", "As directed"),
        3: ("ml", "Oral", "Month(s)", "As directed"),
        4: (None, "Intravenous", "Day(s)", "Slowly"),
    }


def test_lab_counts_keep_the_inverted_reading(spark):
    from wardbook.plans import lab

    def res(rid, test, rtype, abnormal, value="x", active="Y"):
        return {"result_id": rid, "analysis_id": rid, "accession_number": "A", "patient_identifier": "P",
                "test_name": test, "test_section": "S", "test_active": active, "result_type": rtype, "value": value,
                "abnormal": abnormal, "referred_out": False, "last_updated": D(2024, 3, 1)}

    rows = [res(1, "T1", "D", False), res(2, "T1", "D", True), res(3, "T1", "D", False, value="  "),
            res(4, "T2", "N", True), res(5, "T3", "D", False, active=" n ")]
    m = Model.of(spark, lab_result=frame(spark, "lab_result", rows))
    got = {r.test_name: (r.total, r.positive, r.negative) for r in lab.lab_test_counts(m, "2024-03-01", "2024-03-31").collect()}
    assert got == {"T1": (2, 1, 1), "T2": (1, None, None)}


def test_root_walk_stops_at_three_steps_or_a_missing_parent(spark):
    from wardbook.operators import obs_tree

    def ob(oid, parent):
        return {"obs_id": oid, "person_id": 1, "encounter_id": 1, "concept_id": 1, "obs_group_id": parent,
                "obs_datetime": D(2024, 1, 1), "date_created": D(2024, 1, 1), "voided": False}

    rows = [ob(1, None), ob(2, 1), ob(3, 2), ob(4, 3), ob(5, 4), ob(6, 99), ob(6, 99)]
    m = Model.of(spark, obs=frame(spark, "obs", rows))
    got = {r.obs_id: (r.root_id, r.depth, r.complete) for r in obs_tree.obs_root_groups(m).collect()}
    assert got == {2: (1, 1, True), 3: (1, 2, True), 4: (1, 3, True), 5: (2, 3, False), 6: (6, 0, False)}
    roots = spark.createDataFrame([(1,)], "root_id bigint")
    below = {r.obs_id for r in obs_tree.below(m, roots).collect()}
    assert below == {2, 3, 4}


def test_pivot_margins_count_patients_once(spark):
    def v(vid, pid, vtype):
        return {"visit_id": vid, "uuid": f"v{vid}", "patient_id": pid, "visit_type": vtype, "date_started": D(2024, 1, vid),
                "location": "x", "voided": False, "attributes": []}

    def p(pid, gender):
        return {"person_id": pid, "uuid": f"p{pid}", "gender": gender, "birthdate_estimated": False, "dead": False,
                "date_created": D(2020, 1, 1), "voided": False, "names": [], "addresses": [], "identifiers": [],
                "attributes": []}

    visits_rows = [v(1, 1, "OPD"), v(2, 1, "IPD"), v(3, 2, "OPD"), v(4, 3, "OPD"), v(5, 4, "OPD")]
    people = [p(1, "f"), p(2, "M"), p(3, None), p(4, "X")]
    m = Model.of(spark, visit=frame(spark, "visit", visits_rows), person=frame(spark, "person", people))
    got = {r.visit_type: (r.m, r.f, r.o, r.unknown, r.total) for r in visits.visit_type_gender_pivot(m, "2024-01-01", "2024-01-31").collect()}
    assert got == {"OPD": (1, 1, 0, 1, 4), "IPD": (0, 1, 0, 0, 1), "Total": (1, 1, 0, 1, 4)}


def test_chronic_chart_sums_overlapping_doses(spark):
    rows = [
        _drug_order(1, "A", D(2024, 1, 1), stop=D(2024, 1, 10)),
        _drug_order(2, "A", D(2024, 1, 5)),
        _drug_order(3, "B", D(2024, 1, 3), stop=D(2024, 1, 4)),
    ]
    rows[1]["drug_order"]["dose"] = 2.0
    m = Model.of(spark, clinical_order=frame(spark, "clinical_order", rows))
    got = {(r.change_date.isoformat(), r.drug): r.dose for r in orders.chronic_treatment_chart(m).collect()}
    assert got == {
        ("2024-01-01", "A"): 1.0, ("2024-01-03", "A"): 1.0, ("2024-01-03", "B"): 1.0, ("2024-01-04", "A"): 1.0,
        ("2024-01-05", "A"): 3.0, ("2024-01-10", "A"): 2.0,
    }


def test_empty_periods_give_no_day_grid_and_no_delivery_row(spark):
    rows = [{"order_id": 1, "uuid": "u1", "patient_id": 1, "encounter_id": 1, "concept_id": 9, "order_type": "Radiology Order",
             "order_action": "NEW", "urgency": "ROUTINE", "care_setting": "OPD", "date_created": D(2024, 3, 5),
             "date_activated": D(2024, 3, 5), "voided": False}]
    m = Model.of(spark, clinical_order=frame(spark, "clinical_order", rows))
    assert orders.daily_order_patients(m, "2023-01-01", "2023-12-31").count() == 0
    (grid,) = orders.daily_order_patients(m, "2024-03-01", "2024-03-31").collect()
    assert grid.day_5 == 1 and sum(grid) == 1
    cs = [concept(1, "Immediate post partum record", "ConvSet")]
    m2 = Model.of(spark, concept=frame(spark, "concept", cs), obs=frame(spark, "obs", []), person=frame(spark, "person", []))
    assert morbidity.deliveries_by_age(m2, "2024-01-01", "2024-12-31").count() == 0


def test_billing_status_attaches_lines_to_visits(spark):
    visit = {"visit_id": 1, "uuid": "V1", "patient_id": 1, "visit_type": "OPD", "date_started": D(2024, 1, 2),
             "location": "x", "voided": False, "attributes": []}
    enc = {"encounter_id": 1, "visit_id": 1, "patient_id": 1, "encounter_type": "Consultation",
           "encounter_datetime": D(2024, 1, 2), "date_created": D(2024, 1, 2), "voided": False, "location": "x"}
    order = {"order_id": 1, "uuid": "ORD-1", "patient_id": 1, "encounter_id": 1, "concept_id": 9,
             "order_type": "Lab Order", "order_action": "NEW", "urgency": "ROUTINE", "care_setting": "OPD",
             "date_created": D(2024, 1, 2), "date_activated": D(2024, 1, 2), "voided": False}
    lines = [
        {"line_id": 1, "display_name": "lab", "qty_invoiced": 0.0, "qty_to_invoice": 1.0, "external_order_id": "ORD-1"},
        {"line_id": 2, "display_name": "fee", "qty_invoiced": 1.0, "qty_to_invoice": 1.0, "external_order_id": None},
        {"line_id": 3, "display_name": "done", "qty_invoiced": 1.0, "qty_to_invoice": 0.0, "external_order_id": "ORD-1"},
    ]
    so = {"erp_order_id": 1, "name": "SO1", "date_order": D(2024, 1, 2), "partner_uuid": "P1", "state": "sale",
          "external_order_id": "ORD-1", "order_lines": lines}
    inv = {"erp_invoice_id": 1, "number": "INV1", "type": "out_invoice", "state": "paid", "date": dt.date(2024, 1, 3),
           "date_due": dt.date(2024, 1, 10), "partner_uuid": "P1",
           "invoice_lines": [{"line_id": 4, "display_name": "lab", "origin": "SO1"}]}
    m = Model.of(
        spark, visit=frame(spark, "visit", [visit]), encounter=frame(spark, "encounter", [enc]),
        clinical_order=frame(spark, "clinical_order", [order]), erp_order=frame(spark, "erp_order", [so]),
        erp_invoice=frame(spark, "erp_invoice", [inv]),
    )
    got = {r.visit_uuid: (r.lines, r.approved) for r in billing.billing_status_by_visit(m, "2024-02-01").collect()}
    # Line 3 is fully invoiced and retired; line 1 (not approved) and invoice line 4 (paid) sit on the visit.
    assert got == {"V1": (2, False), "no-visit": (1, False)}


def test_visit_line_list_attributes(spark):
    visit = {"visit_id": 1, "uuid": "V1", "patient_id": 1, "visit_type": "OPD", "date_started": D(2024, 1, 2),
             "location": "x", "voided": False,
             "attributes": [{"name": "Visit Status", "value_reference": "old", "voided": True},
                            {"name": "Visit Status", "value_reference": "OPD", "voided": False}]}
    person = {"person_id": 1, "uuid": "p1", "gender": "F", "birthdate_estimated": False, "dead": False,
              "date_created": D(2020, 1, 1), "voided": False,
              "names": [], "addresses": [],
              "identifiers": [{"identifier": "H-1", "identifier_type": "Hospital number", "preferred": True, "voided": False},
                              {"identifier": "H-2", "identifier_type": "Hospital number", "preferred": False, "voided": False}],
              "attributes": [{"attribute_type": "Phone number", "value": "555", "voided": False}]}
    m = Model.of(spark, visit=frame(spark, "visit", [visit]), person=frame(spark, "person", [person]))
    (r,) = visits.visit_line_list(
        m, "2024-01-01", "2024-01-31", person_attributes=["Phone number", "Clinic number"], visit_attributes=["Visit Status"]
    ).collect()
    assert r.hospital_number == "H-1"
    assert r.attrs == {"Phone number": "555", "Visit Status": "OPD"}


def test_latest_disposition_and_encounter_values(spark):
    cs = [concept(1, "Disposition Set", "ConvSet"), concept(2, "Disposition", "Question", "Coded"),
          concept(3, "Disposition Note", "Question", "Text"), concept(4, "Admit Patient"), concept(5, "Refer Patient"),
          concept(6, "Pulse", "Question", "Numeric")]

    def ob(oid, cid, t, group=None, coded=None, text=None, num=None, enc=1):
        return {"obs_id": oid, "person_id": 1, "encounter_id": enc, "concept_id": cid, "obs_group_id": group,
                "obs_datetime": t, "date_created": t, "value_coded": coded, "value_text": text, "value_numeric": num,
                "voided": False}

    rows = [
        ob(10, 1, D(2024, 1, 1)), ob(11, 2, D(2024, 1, 1), 10, coded=4), ob(12, 3, D(2024, 1, 1), 10, text="first"),
        ob(20, 1, D(2024, 2, 1), enc=2), ob(21, 2, D(2024, 2, 1), 20, coded=5, enc=2),
        ob(22, 3, D(2024, 2, 1), 20, text="older note", enc=2), ob(23, 3, D(2024, 2, 1), 20, text="newer note", enc=2),
        ob(30, 6, D(2024, 2, 1, 8), num=72.0, enc=2), ob(31, 6, D(2024, 2, 1, 9), num=80.5, enc=2),
    ]
    enc = [{"encounter_id": e, "visit_id": 100 + e, "patient_id": 1, "encounter_type": "Consultation",
            "encounter_datetime": D(2024, e, 1), "date_created": D(2024, e, 1), "voided": False, "location": "x"}
           for e in (1, 2)]
    m = Model.of(spark, concept=frame(spark, "concept", cs), obs=frame(spark, "obs", rows),
                 encounter=frame(spark, "encounter", enc))
    (d,) = observations.latest_disposition(m).collect()
    assert (d.disposition, d.note, d.visit_id) == ("Refer Patient", "newer note", 102)
    wide = {r.encounter_id: r["values"] for r in observations.encounter_obs_wide(m, ["pulse"]).collect()}
    assert wide == {2: {"pulse": "80.5"}}


def test_programme_states_order_and_transitions(spark):
    from wardbook.plans import programs

    states = [
        {"state": "Controlled", "start_date": dt.date(2024, 3, 1), "end_date": None, "voided": False},
        {"state": "Newly diagnosed", "start_date": dt.date(2024, 1, 1), "end_date": dt.date(2024, 3, 1), "voided": False},
        {"state": "Wrong", "start_date": dt.date(2024, 2, 1), "end_date": None, "voided": True},
    ]
    enrol = {"patient_program_id": 1, "patient_id": 1, "program": "diabetes", "date_enrolled": D(2024, 1, 1),
             "voided": False, "states": states, "episode_encounter_ids": [],
             "attributes": [{"name": "Registration number", "value": "R-1"}, {"name": "Registration number", "value": "R-2"}]}
    m = Model.of(spark, patient_program=frame(spark, "patient_program", [enrol]))
    (cur,) = programs.program_current_state(m, "2024-01-01", "2024-12-31", "Diabetes").collect()
    assert (cur.state, cur.state_start) == ("Controlled", dt.date(2024, 3, 1))
    moves = {(r.from_state, r.to_state): r.transitions for r in
             programs.program_state_transitions(m, "2024-01-01", "2024-12-31", "Diabetes").collect()}
    assert moves == {(None, "Newly diagnosed"): 1, ("Newly diagnosed", "Controlled"): 1}
    (row,) = programs.program_enrolments(m, "2024-01-01", "2024-12-31").collect()
    assert row.attrs == {"Registration number": "R-1"}
    assert programs.audit_program_attributes(m).count() == 0


def test_patient_dimension_names_and_residency(spark):
    from wardbook.plans import patients

    cs = [concept(1195, "Citizen")]
    person = {"person_id": 1, "uuid": "p1", "gender": "f", "birthdate": dt.date(2000, 2, 29), "birthdate_estimated": False,
              "dead": False, "date_created": D(2020, 1, 1), "voided": False,
              "names": [{"given_name": "OLD", "middle_name": None, "family_name": "NAME", "preferred": True, "voided": True},
                        {"given_name": "  Žofia ", "middle_name": " ", "family_name": "Ñuñez", "preferred": False, "voided": False}],
              "addresses": [{"address1": "a", "city_village": "Town", "voided": False},
                            {"address1": "b", "city_village": "Other", "voided": False}],
              "identifiers": [{"identifier": " H-9 ", "identifier_type": "Hospital number", "preferred": True, "voided": False}],
              "attributes": [{"attribute_type": "Residency category", "value": " 1195", "voided": False}]}
    m = Model.of(spark, concept=frame(spark, "concept", cs), person=frame(spark, "person", [person]))
    (r,) = patients.patient_dimension(m, as_of="2025-02-28").collect()
    assert (r.full_name, r.gender, r.hospital_number, r.city, r.residency, r.age_years) == (
        "Žofia Ñuñez", "F", "H-9", "Town", "Citizen", 24)


def test_posture_needs_a_nonzero_pressure(spark):
    cs = [concept(1, "Posture", "Question", "Coded"), concept(2, "Systolic blood pressure", "Question", "Numeric"),
          concept(3, "Diastolic blood pressure", "Question", "Numeric")]

    def ob(oid, enc, cid, num=None):
        return {"obs_id": oid, "person_id": 1, "encounter_id": enc, "concept_id": cid, "value_numeric": num,
                "obs_datetime": D(2024, 1, 1), "date_created": D(2024, 1, 1), "voided": False}

    rows = [ob(1, 1, 1), ob(2, 1, 2, 0.0),  # zero systolic does not enable posture
            ob(3, 2, 1), ob(4, 2, 3, 80.0),  # a diastolic reading does
            ob(5, 3, 1), ob(6, 3, 1), ob(7, 3, 2, None)]  # a missing reading does not
    m = Model.of(spark, concept=frame(spark, "concept", cs), obs=frame(spark, "obs", rows))
    got = {r.encounter_id: r.posture_obs for r in observations.audit_posture_recording(m).collect()}
    assert got == {1: 1, 3: 2}


def test_xray_parts_count_each_set_and_skip_the_umbrella(spark):
    cs = [
        concept(10, "Chest", "ConvSet", members=[1]), concept(11, "Pelvis", "ConvSet", members=[2]),
        concept(12, "Spine", "ConvSet", members=[2]), concept(13, "Radiology", "ConvSet", members=[10, 11, 12, 1, 2]),
        concept(14, "Knee", "ConvSet", members=[3]),
        concept(1, "Chest PA view", "Radiology"), concept(2, "Spine Pelvis view", "Radiology"), concept(3, "Knee view", "Radiology"),
    ]

    def o(oid, cid):
        return {"order_id": oid, "uuid": f"u{oid}", "patient_id": 1, "encounter_id": 1, "concept_id": cid,
                "order_type": "Radiology Order", "order_action": "NEW", "urgency": "ROUTINE", "care_setting": "OPD",
                "date_created": D(2024, 3, oid), "date_activated": D(2024, 3, oid), "voided": False}

    m = Model.of(spark, concept=frame(spark, "concept", cs),
                 clinical_order=frame(spark, "clinical_order", [o(1, 1), o(2, 2), o(3, 3)]))
    got = {r.part: (r.orders, r.ordering) for r in orders.xray_orders_by_part(m, "2024-03-01", "2024-03-31").collect()}
    assert got == {"Chest/Lungs": (1, 1), "Spine": (1, 5), "Pelvis": (1, 8), "Knee": (1, 13), "Total": (4, 14)}


def test_note_phrases_match_case_blind_but_not_spacing(spark):
    cs = [concept(1, "Consultation Note", "Question", "Text")]

    def ob(oid, text):
        return {"obs_id": oid, "person_id": 1, "encounter_id": 1, "concept_id": 1, "value_text": text,
                "obs_datetime": D(2024, 1, 1), "date_created": D(2024, 1, 1), "voided": False}

    # Made-up note texts for the test.
    rows = [ob(1, "given inj. td today"), ob(2, "INJ TD and inj. td"), ob(3, "inj  td"), ob(4, "none"), ob(4, "none")]
    m = Model.of(spark, concept=frame(spark, "concept", cs), obs=frame(spark, "obs", rows))
    got = {r.obs_id: r.matched for r in observations.notes_mentioning_phrases(m, "2024-01-01", "2024-01-31").collect()}
    assert got == {1: "INJ. TD", 2: "INJ. TD"}


def test_ultrasound_members_are_zero_filled_and_split_by_emergency(spark):
    cs = [concept(1, "USG", "ConvSet", members=[2, 3]), concept(2, "Abdomen ultrasound", "Radiology", short="USG Abdomen"),
          concept(3, "Soft tissue ultrasound", "Radiology")]
    visit = [{"visit_id": 1, "uuid": "v1", "patient_id": 1, "visit_type": "Emergency", "date_started": D(2024, 3, 1),
              "location": "x", "voided": False, "attributes": []}]
    enc = [{"encounter_id": 1, "visit_id": 1, "patient_id": 1, "encounter_type": "Consultation",
            "encounter_datetime": D(2024, 3, 1), "date_created": D(2024, 3, 1), "voided": False, "location": "x"}]

    def o(oid, encounter_id):
        return {"order_id": oid, "uuid": f"u{oid}", "patient_id": 1, "encounter_id": encounter_id, "concept_id": 2,
                "order_type": "USG Order", "order_action": "NEW", "urgency": "STAT", "care_setting": "OPD",
                "date_created": D(2024, 3, oid), "date_activated": D(2024, 3, oid), "voided": False}

    m = Model.of(spark, concept=frame(spark, "concept", cs), visit=frame(spark, "visit", visit),
                 encounter=frame(spark, "encounter", enc), clinical_order=frame(spark, "clinical_order", [o(1, 1), o(2, 7)]))
    got = {r.test: (r.non_emergency, r.emergency, r.total) for r in orders.ultrasound_cases(m, "2024-03-01", "2024-03-31").collect()}
    assert got == {"USG Abdomen": (1, 1, 2), "Soft tissue ultrasound": (0, 0, 0), "Total": (1, 1, 2)}


def test_concept_names_pick_preferred_then_smallest(spark):
    from wardbook.plans import patients

    def nm(name, kind, pref=False, voided=False, locale="en"):
        return {"name": name, "concept_name_type": kind, "locale": locale, "locale_preferred": pref, "voided": voided}

    cs = [
        {"concept_id": 1, "class_name": "Misc", "datatype": "N/A", "retired": True, "set_members": [5, 5, 6],
         "names": [nm("Zeta", "FULLY_SPECIFIED"), nm("Alpha", "FULLY_SPECIFIED"), nm("AAA", "FULLY_SPECIFIED", voided=True),
                   nm("Short", "SHORT"), nm("Préféré", "FULLY_SPECIFIED", pref=True, locale="fr")]},
        {"concept_id": 2, "class_name": "Misc", "datatype": "N/A", "retired": False, "set_members": [],
         "names": [nm("Beta", "FULLY_SPECIFIED"), nm("Gamma", "FULLY_SPECIFIED", pref=True)]},
    ]
    m = Model.of(spark, concept=frame(spark, "concept", cs))
    got = {r.concept_id: (r.full_name, r.short_name, r.retired, r.member_count) for r in patients.concept_dimension(m).collect()}
    assert got == {1: ("Alpha", "Short", True, 2), 2: ("Gamma", None, False, 0)}


def test_readmission_horizon_edges(spark):
    from wardbook.plans import readmission

    rows = [
        (1, 1, D(2024, 1, 1), D(2024, 1, 31, 12)),
        (2, 1, D(2024, 3, 1, 12), D(2024, 3, 5)),  # starts exactly 30 days after stay 1 stopped: a readmission
        (3, 2, D(2024, 1, 1), D(2024, 1, 10)),
        (4, 2, D(2024, 1, 10), D(2024, 1, 12)),  # starts at the very stop time: not after it
        (5, 3, D(2024, 1, 1), D(2024, 1, 2)),
        (6, 3, D(2024, 2, 2), D(2024, 2, 3)),  # 31 days later: too late
    ]
    stays = spark.createDataFrame(rows, "visit_id bigint, patient_id bigint, date_started timestamp_ntz, date_stopped timestamp_ntz")
    got = {r.visit_id: r.readmitted for r in readmission.stay_labels(stays).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False}


def test_chronic_chart_across_months_and_open_orders(spark):
    rows = [
        _drug_order(1, "A", D(2024, 1, 20)),  # open from January on
        _drug_order(2, "B", D(2024, 3, 15), stop=D(2024, 4, 2)),
        _drug_order(3, "C", D(2024, 5, 1), stop=D(2024, 4, 1)),  # ends before it starts: covers nothing
    ]
    m = Model.of(spark, clinical_order=frame(spark, "clinical_order", rows))
    got = {(r.change_date.isoformat(), r.drug): r.dose for r in orders.chronic_treatment_chart(m).collect()}
    assert got == {
        ("2024-01-20", "A"): 1.0, ("2024-03-15", "A"): 1.0, ("2024-03-15", "B"): 1.0,
        ("2024-04-01", "A"): 1.0, ("2024-04-01", "B"): 1.0, ("2024-04-02", "A"): 1.0,
        ("2024-05-01", "A"): 1.0,
    }


def test_inpatients_per_day_count_patients_not_beds(spark):
    def stay(sid, pid, bed, start, stop=None, voided=False):
        return {"bed_assignment_id": sid, "bed_id": bed, "patient_id": pid, "encounter_id": 1,
                "date_started": start, "date_stopped": stop, "voided": voided}

    rows = [
        stay(1, 1, 10, D(2024, 3, 1, 8), D(2024, 3, 3, 9)),  # moves bed on the 3rd
        stay(2, 1, 11, D(2024, 3, 3, 9), D(2024, 3, 4, 10)),
        stay(3, 2, 10, D(2024, 3, 2, 12), D(2024, 3, 2, 18)),  # in and out the same day: exit day not counted
        stay(4, 3, 12, D(2024, 3, 4, 7)),  # still in
        stay(5, 4, 12, D(2024, 3, 1), D(2024, 3, 5), voided=True),
    ]
    m = Model.of(spark, bed_stay=frame(spark, "bed_stay", rows))
    got = {r.day.isoformat(): r.inpatients for r in inpatient.active_inpatients_per_day(m, "2024-03-01", "2024-03-05", as_of="2024-03-06").collect()}
    assert got == {"2024-03-01": 1, "2024-03-02": 1, "2024-03-03": 1, "2024-03-04": 1, "2024-03-05": 1}


def test_merge_keeps_latest_version_and_voided_rows(spark):
    from wardbook.plans import curation

    def ob(oid, created, value, voided=False):
        return {"obs_id": oid, "person_id": 1, "encounter_id": 1, "concept_id": 1, "obs_datetime": D(2024, 1, 1),
                "date_created": created, "value_numeric": value, "voided": voided}

    first = frame(spark, "obs", [ob(1, D(2024, 1, 1), 70.0), ob(2, D(2024, 1, 1), 80.0)])
    second = frame(spark, "obs", [ob(1, D(2024, 2, 1), 72.0), ob(2, D(2024, 2, 1), 80.0, voided=True),
                                  ob(2, D(2024, 2, 1), 80.0, voided=True), ob(3, D(2024, 2, 1), 90.0)])
    older = frame(spark, "obs", [ob(3, D(2023, 12, 1), 10.0)])
    merged = curation.merge_changes(curation.merge_changes(first, second), older)
    got = {r.obs_id: (r.value_numeric, r.voided) for r in merged.collect()}
    assert got == {1: (72.0, False), 2: (80.0, True), 3: (90.0, False)}


def test_quarantine_reasons_in_order(spark):
    from wardbook.plans import curation

    cs = [concept(1, "Pulse", "Question", "Numeric"), concept(2, "Note", "Question", "Text")]
    enc = [{"encounter_id": 1, "patient_id": 1, "encounter_type": "Consultation", "encounter_datetime": D(2024, 1, 1),
            "date_created": D(2024, 1, 1), "voided": False, "location": "x"}]

    def ob(oid, cid, eid, pid=1, num=None, text=None, voided=False):
        return {"obs_id": oid, "person_id": pid, "encounter_id": eid, "concept_id": cid, "obs_datetime": D(2024, 1, 1),
                "date_created": D(2024, 1, 1), "value_numeric": num, "value_text": text, "voided": voided}

    rows = [
        ob(1, 9, 99),  # unknown concept wins over unknown encounter
        ob(2, 1, 99, num=1.0),
        ob(3, 1, 1, pid=2, num=1.0),
        ob(4, 1, 1, text="72"),  # a number kept as text
        ob(5, 1, 1),  # no value at all: valid
        ob(6, 2, 1, text="fine", voided=True),  # voided rows are checked too, and this one is valid
        ob(7, 2, 1, num=3.0, voided=True),
    ]
    m = Model.of(spark, concept=frame(spark, "concept", cs), encounter=frame(spark, "encounter", enc),
                 obs=frame(spark, "obs", rows))
    got = {r.obs_id: r.reason for r in curation.validate_obs(m).collect()}
    assert got == {1: "unknown_concept", 2: "unknown_encounter", 3: "person_mismatch", 4: "value_type",
                   5: None, 6: None, 7: "value_type"}
