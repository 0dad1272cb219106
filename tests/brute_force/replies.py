"""Reference implementations of the jobs that process landed feature service responses."""

import json
from collections import Counter
from datetime import timedelta
from functools import cached_property
from itertools import pairwise
from types import SimpleNamespace

from headpond.functions.fields import (
    EXPORT_CANDIDATES,
    TEMPLATE_NAME_FIELDS,
    TEMPLATE_OWNER_FIELDS,
    VIABILITY_DAM_CANDIDATES,
)
from tests.brute_force import plane
from tests.brute_force.areas import AreaJobs, AreaRun, deduplicate_by_key
from tests.brute_force.tables import (
    LAYERS,
    Layer,
    group_by_key,
    get_week_start,
    with_shape,
)


def get_typed_member(value, name, expected_type):
    return (
        value[name]
        if isinstance(value, dict) and type(value.get(name)) is expected_type
        else expected_type()
    )


def parse(reply):
    """Parse a response in place, setting ``status``, ``listed`` (raw features), ``kept`` (valid ones) and ``fields``."""
    try:
        reply.body = json.loads(reply.payload or "", parse_constant=int)
    except ValueError:
        reply.body = None
    if not 200 <= (reply.http_status or 0) <= 399:
        reply.status = "http_error"
    else:
        reply.status = (
            "malformed"
            if not isinstance(reply.body, dict)
            else "service_error" if "error" in reply.body else "good"
        )
    reply.id, reply.is_good = reply.response_id, reply.status == "good"
    reply.listed, features = (
        get_typed_member(reply.body, "features", list) if reply.is_good else []
    ), []
    for index, raw_feature in enumerate(reply.listed):
        attributes, geometry = get_typed_member(
            raw_feature, "attributes", dict
        ), get_typed_member(raw_feature, "geometry", dict)
        shape = (
            plane.get_usable_rings(geometry.get("rings"))
            if reply.layer_name in LAYERS[:2]
            else []
        )
        if reply.layer_name == "dams" and plane.is_valid_coordinate(
            geometry.get("x"), geometry.get("y")
        ):
            shape = [[(float(geometry["x"]), float(geometry["y"]))]]
        object_id = next(
            (value for name, value in attributes.items() if name.lower() == "objectid"),
            None,
        )
        feature = SimpleNamespace(
            attributes=attributes,
            object_id=object_id if type(object_id) is int else None,
        )
        features.append(with_shape(feature, index, shape))
    reply.kept = Layer(features)
    reply.fields = list(
        dict.fromkeys(name for feature in reply.kept for name in feature.attributes)
    )
    return reply


def pick_best_field(fields, rank):
    """Return the first field with the lowest rank, ignoring fields ranked None."""
    ranked = [
        (rank(name.upper()), index, name)
        for index, name in enumerate(fields)
        if rank(name.upper()) is not None
    ]
    return min(ranked)[2] if ranked else None


def export_field(reply, target):
    def rank(name):
        if (reply.layer_name, target) == ("counties", "name") and "GNIS" in name:
            return None
        candidates = EXPORT_CANDIDATES[reply.layer_name][target]
        return min(
            (
                (i, name != candidate)
                for i, candidate in enumerate(candidates)
                if candidate in name
            ),
            default=None,
        )

    return pick_best_field(reply.fields, rank)


def dam_field(fields, target):
    def rank(name):
        candidates = VIABILITY_DAM_CANDIDATES[target]
        ranks = [
            (i, name != candidate)
            for i, candidate in enumerate(candidates)
            if f"{name}_".startswith(f"{candidate}_")
        ]
        ranks += [
            (len(candidates), True)
            for candidate in candidates
            if candidate.replace("_", "") in name.replace("_", "")
        ]
        return None if name.endswith("_RIGHT") else min(ranks, default=None)

    return pick_best_field(list({name.upper(): name for name in fields}.values()), rank)


FIRST_MATCH_RULES = {
    "counties": {
        "name": lambda name: "NAME" in name.replace("_", "") or None,
        "geoid": lambda name: "GEOID" in name.replace("_", "")
        or "FIPS" in name.replace("_", "")
        or None,
    },
    "waterbodies": {
        "name": lambda name: {"GNIS_NAME": -1, "WATERBODY_NAME": 0}.get(
            name, ("GNIS" in name and "NAME" in name) or None
        ),
        "ftype": lambda name: "FTYPE" in name or "FEATURE_TYPE" in name or None,
        "area": lambda name: "AREASQKM" in name or "AREA_SQKM" in name or None,
    },
}


def first_fit(reply, target):
    return pick_best_field(reply.fields, FIRST_MATCH_RULES[reply.layer_name][target])


def text(feature, field):
    value = feature and feature.attributes.get(field)
    return (
        ""
        if field is None
        else (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )
    )


def number(feature, field):
    value = feature and feature.attributes.get(field)
    return float(value) if type(value) in (int, float) else None


def values(feature, reply, resolve_field, *targets):
    return [
        (number if target in ("area", "latitude", "longitude") else text)(
            feature, resolve_field(reply, target)
        )
        for target in targets
    ]


def joined(left, right):
    sides = (("left", left.fields, right.fields), ("right", right.fields, left.fields))
    return [
        (side, name, f"{name}_{side}" if name in other_fields else name)
        for side, fields, other_fields in sides
        for name in fields
    ]


class ReplyJobs(AreaJobs):
    @cached_property
    def replies(self):
        return sorted(
            map(parse, {r.response_id: r for r in self.deliveries}.values()),
            key=lambda r: (r.fetched_at, r.id),
        )

    @cached_property
    def good(self):
        return [reply for reply in self.replies if reply.is_good]

    @cached_property
    def current(self):
        return {(reply.aoi_id, reply.layer_name): reply for reply in self.replies}

    def current_good(self, aoi_id, *layers):
        replies = [self.current.get((aoi_id, layer)) for layer in layers]
        return replies if all(reply and reply.is_good for reply in replies) else None

    @cached_property
    def landed_runs(self):
        replies_by_aoi = {
            row[0]: self.current_good(row[0], *LAYERS)
            for row in self.run_metadata()
            if row[1]
        }
        return [
            (AreaRun(self.areas[aoi_id], *(reply.kept for reply in replies)), *replies)
            for aoi_id, replies in replies_by_aoi.items()
        ]

    def run_metadata(self):
        fetched_aoi_ids = {reply.aoi_id for reply in self.replies}
        for aoi_id in (r.aoi_id for r in self.requests):
            counts = [0, 0, 0]
            reason = (
                "invalid_request"
                if aoi_id not in self.areas
                else None if aoi_id in fetched_aoi_ids else "not_fetched"
            )
            for i, (layer, singular_name) in enumerate(
                zip(LAYERS, ("waterbody", "county", "dam"))
            ):
                if not reason and not self.current_good(aoi_id, layer):
                    reason = f"{singular_name}_query_failed"
                if not reason:
                    counts[i] = len(self.current[aoi_id, layer].kept)
                    reason = None if counts[0] else "no_waterbodies"
            yield aoi_id, reason is None, *counts, reason

    def feature_scan_audit(self):
        delivery_counts = Counter(row.response_id for row in self.deliveries)
        for r in self.replies:
            error_code = (
                get_typed_member(r.body, "error", dict).get("code")
                if r.status == "service_error"
                else None
            )
            is_truncated = r.is_good and (
                len(r.listed) >= 5000 or r.body.get("exceededTransferLimit") is True
            )
            yield (
                r.id,
                r.aoi_id,
                r.layer_name,
                delivery_counts[r.id],
                r.status,
                error_code if type(error_code) is int else None,
                len(r.listed),
                len(r.kept),
                is_truncated,
            )

    def scan_polygon_features(self):
        for r in (r for r in self.good if r.layer_name != "dams"):
            for f in r.kept:
                yield (
                    r.id,
                    f.id,
                    r.aoi_id,
                    r.layer_name,
                    f.object_id,
                    len(f.attributes),
                    len(f.shape),
                    sum(map(len, f.shape)),
                    *f.box,
                )

    def scan_point_features(self):
        for r in (r for r in self.good if r.layer_name == "dams"):
            yield from (
                (
                    r.id,
                    f.id,
                    r.aoi_id,
                    f.object_id,
                    text(f, "FEDERAL_ID"),
                    len(f.attributes),
                    *f.box[:2],
                )
                for f in r.kept
            )

    def response_field_catalog(self):
        for r in self.good:
            for position, name in enumerate(r.fields):
                field_values = [
                    f.attributes[name] for f in r.kept if name in f.attributes
                ]
                non_null_types = [
                    {str: "text", int: "number", float: "number"}.get(type(v), "mixed")
                    for v in field_values
                    if v is not None
                ]
                field_type = (
                    "empty"
                    if not non_null_types
                    else non_null_types[0] if len(set(non_null_types)) == 1 else "mixed"
                )
                yield r.id, name, r.layer_name, position, len(field_values), len(
                    non_null_types
                ), field_type

    def join_suffixing(self):
        for aoi_id in {reply.aoi_id for reply in self.replies}:
            for layers in (
                ("waterbodies", "counties"),
                ("waterbodies", "dams"),
                ("dams", "counties"),
            ):
                if replies := self.current_good(aoi_id, *layers):
                    yield from (
                        (aoi_id, "_".join(layers), position, *column)
                        for position, column in enumerate(joined(*replies))
                    )

    def resolve_candidate_major(self):
        return [
            (r.id, target, r.layer_name, export_field(r, target))
            for r in self.good
            for target in EXPORT_CANDIDATES.get(r.layer_name, ())
        ]

    def resolve_column_major(self):
        return [
            (r.id, target, r.layer_name, first_fit(r, target))
            for r in self.good
            for target in FIRST_MATCH_RULES.get(r.layer_name, ())
        ]

    def resolve_side_aware(self):
        for aoi_id in {reply.aoi_id for reply in self.replies}:
            if replies := self.current_good(aoi_id, "dams", "counties"):
                joined_fields = [name for _, _, name in joined(*replies)]
                for target in VIABILITY_DAM_CANDIDATES:
                    yield aoi_id, target, dam_field(
                        replies[0].fields, target
                    ), dam_field(joined_fields, target)

    def landed_waterbody_county_table(self):
        for run, waterbodies, counties, _ in self.landed_runs:
            for w, c in run.waterbody_counties:
                waterbody_values = values(
                    w, waterbodies, export_field, "name", "ftype", "fcode", "area"
                )
                yield run.id, w.id, c and c.id, *waterbody_values, *values(
                    c, counties, export_field, "name", "geoid"
                )

    def landed_pair_clean_table(self):
        rows = []
        for run, waterbodies, _, dams in self.landed_runs:
            for w, _, d, distance in run.pairs:
                dam_values = values(
                    d, dams, export_field, "name", "state", "county", "purpose", "owner"
                )
                rows.append(
                    (
                        run.id,
                        w.id,
                        d.id,
                        *values(w, waterbodies, export_field, "name", "ftype", "area"),
                        *dam_values,
                        distance,
                    )
                )
        return deduplicate_by_key(rows, lambda row: (row[0], row[3], row[6]))

    def landed_template_table(self):
        rows = []
        for run, waterbodies, _, dams in self.landed_runs:
            name_field = next(
                (
                    field
                    for field in TEMPLATE_NAME_FIELDS
                    if field in waterbodies.fields
                ),
                None,
            )
            owner_field = next(
                (field for field in TEMPLATE_OWNER_FIELDS if field in dams.fields), None
            )
            rows += [
                (run.id, w.id, d.id, text(w, name_field), x, y, text(d, owner_field))
                for w, d, x, y in run.sites
            ]
        return deduplicate_by_key(rows, lambda row: (row[0], *row[3:]))

    def landed_viability_table(self):
        targets = [target for target in VIABILITY_DAM_CANDIDATES if target != "county"]
        for run, waterbodies, counties, dams in self.landed_runs:
            for d, c, w in run.viability:
                county, resolve_field = (
                    (run.waterbody_counties[0][1], export_field)
                    if run.clipped
                    else (c, first_fit)
                )
                waterbody_values = values(
                    w, waterbodies, first_fit, "name", "ftype", "area"
                )
                dam_values = values(d, dams.fields, dam_field, *targets)
                yield (
                    run.id,
                    d.id,
                    c and c.id,
                    w and w.id,
                    *dam_values,
                    *waterbody_values,
                    *values(county, counties, resolve_field, "name", "geoid"),
                )

    def column_order_backfill(self):
        for run, waterbodies, counties, dams in self.landed_runs:
            for d, c, w in run.viability:
                dam_values = values(
                    d, dams.fields, dam_field, *VIABILITY_DAM_CANDIDATES
                )
                waterbody_values = values(
                    w, waterbodies, first_fit, "name", "ftype", "area"
                )
                yield (
                    run.id,
                    d.id,
                    c and c.id,
                    w and w.id,
                    *dam_values,
                    *waterbody_values,
                    *values(c, counties, first_fit, "name", "geoid"),
                )

    def attribute_stringify(self):
        for r in (r for r in self.good if r.kept):
            name_field, owner_field = export_field(r, "name"), (
                export_field(r, "owner") if r.layer_name == "dams" else None
            )
            yield from (
                (r.id, f.id, r.layer_name, text(f, name_field), text(f, owner_field))
                for f in r.kept
            )

    def link_run_from_responses(self):
        runs = {run.id: run for run, *_ in self.landed_runs}
        clean_pair_counts, site_counts = (
            Counter(row[0] for row in job())
            for job in (self.landed_pair_clean_table, self.landed_template_table)
        )
        for aoi_id, ok, *_, reason in self.run_metadata():
            run = runs.get(aoi_id)
            link_counts = (
                map(len, (run.waterbody_counties, run.dams, run.pairs))
                if ok
                else (0, 0, 0)
            )
            yield aoi_id, ok, reason, *link_counts, clean_pair_counts[
                aoi_id
            ], site_counts[aoi_id], (len(run.viability) if ok else 0)

    def response_completeness(self):
        for (aoi_id, layer), expected in self.fetched.items():
            for reply in self.current_good(aoi_id, layer) or []:
                features_in_bbox = reply.kept.meeting(
                    [plane.box_ring(self.areas[aoi_id].box)]
                )
                landed_count = len(
                    {
                        ("place", f.id) if f.object_id is None else f.object_id
                        for f in features_in_bbox
                    }
                )
                yield (
                    aoi_id,
                    layer,
                    reply.id,
                    landed_count,
                    len(reply.kept) - len(features_in_bbox),
                    len(expected),
                    len(expected) - landed_count,
                )

    @cached_property
    def envelopes(self):
        return {
            aoi_id: tuple(round(bound, 7) for bound in area.box)
            for aoi_id, area in self.areas.items()
        }

    @cached_property
    def complete(self):
        truncated_ids = {row[0] for row in self.feature_scan_audit() if row[-1]}
        return [
            r
            for r in self.current.values()
            if r.is_good and r.id not in truncated_ids and r.aoi_id in self.areas
        ]

    def reusable(self, aoi_id, layer):
        box = self.envelopes[aoi_id]
        return [
            r
            for r in self.complete
            if r.layer_name == layer
            and plane.boxes_overlap(self.envelopes[r.aoi_id], box)
        ]

    def gap(self, aoi_id, layer):
        fetched_boxes = [
            self.envelopes[reply.aoi_id] for reply in self.reusable(aoi_id, layer)
        ]
        return plane.without_boxes(self.envelopes[aoi_id], fetched_boxes)

    def fetch_backlog(self):
        for aoi_id, box in self.envelopes.items():
            for layer in LAYERS:
                uncovered_boxes, replies = self.gap(aoi_id, layer), [
                    r for r in self.complete if r.layer_name == layer
                ]
                status = (
                    "own"
                    if any(r.aoi_id == aoi_id for r in replies)
                    else "fetch" if uncovered_boxes else "reuse"
                )
                uncovered_share = (
                    sum(map(plane.box_area, uncovered_boxes)) / plane.box_area(box)
                    if plane.box_area(box)
                    else None
                )
                available_ids = {
                    f.object_id
                    for r in replies
                    for f in r.kept.meeting([plane.box_ring(box)])
                } - {None}
                yield aoi_id, layer, status, uncovered_share, *(
                    plane.total_bounds(uncovered_boxes)
                    if uncovered_boxes
                    else [None] * 4
                ), len(available_ids)

    def refetch_changes(self):
        def build_snapshot(reply):
            return {
                f.object_id: (
                    {
                        name: (v, type(v) is bool)
                        for name, v in f.attributes.items()
                        if v is not None
                    },
                    f.shape,
                )
                for f in reply.kept
                if f.object_id is not None
            }

        for key, replies in group_by_key(
            self.good, lambda reply: (reply.aoi_id, reply.layer_name)
        ).items():
            for previous, current in pairwise(replies):
                old, new = build_snapshot(previous), build_snapshot(current)
                changes = dict.fromkeys(
                    new.keys() - old.keys(), "added"
                ) | dict.fromkeys(old.keys() - new.keys(), "removed")
                for i in (i for i in old.keys() & new.keys() if old[i] != new[i]):
                    changes[i] = (
                        "geometry"
                        if old[i][0] == new[i][0]
                        else "attributes" if old[i][1] == new[i][1] else "both"
                    )
                yield from (
                    (current.id, i, *key, previous.id, change)
                    for i, change in changes.items()
                )

    def sightings(self):
        return [
            (reply, feature)
            for reply in self.good
            for feature in reply.kept
            if feature.object_id is not None
        ]

    def feature_store_upsert(self):
        for key, occurrences in group_by_key(
            self.sightings(), lambda pair: (pair[0].layer_name, pair[1].object_id)
        ).items():
            reply, feature = occurrences[-1]
            yield *key, reply.id, feature.id, occurrences[0][0].fetched_at, len(
                {r.id for r, _ in occurrences}
            ), *feature.box

    def approx_distinct_features(self):
        cumulative_ids = {layer: set() for layer in LAYERS}
        for (layer, week), occurrences in group_by_key(
            self.sightings(),
            lambda pair: (pair[0].layer_name, get_week_start(pair[0].fetched_at)),
        ).items():
            weekly_ids = {feature.object_id for _, feature in occurrences}
            cumulative_ids[layer] |= weekly_ids
            yield layer, week, len(occurrences), len(weekly_ids), len(
                cumulative_ids[layer]
            )

    def stream_response_ingest(self):
        for key, replies in group_by_key(
            self.replies, lambda reply: (reply.layer_name, reply.fetched_at.date())
        ).items():
            features = [feature for reply in replies for feature in reply.kept]
            yield (
                *key,
                len(replies),
                sum(not r.is_good for r in replies),
                len(features),
                sum(len(ring) for f in features for ring in f.shape),
            )

    def stream_fetch_status(self):
        for aoi_id, replies in group_by_key(
            (r for r in self.replies if r.layer_name in LAYERS), lambda r: r.aoi_id
        ).items():
            current = [self.current.get((aoi_id, layer)) for layer in LAYERS]
            status = (
                "failed"
                if any(r and not r.is_good for r in current)
                else "ready" if all(current) else "waiting"
            )
            yield aoi_id, status, *(r and r.id for r in current), len(replies), replies[
                -1
            ].fetched_at

    def stream_overdue_fetches(self):
        replies_by_key = group_by_key(
            self.good, lambda reply: (reply.aoi_id, reply.layer_name)
        )
        for request in self.requests:
            for layer in LAYERS:
                latencies = [
                    (r.id, r.fetched_at - request.requested_at)
                    for r in replies_by_key[request.aoi_id, layer]
                ]
                on_time = [
                    (response_id, latency // timedelta(seconds=1))
                    for response_id, latency in latencies
                    if timedelta(0) <= latency <= timedelta(hours=1)
                ]
                yield request.aoi_id, layer, *(
                    on_time[0] if on_time else (None, None)
                ), not on_time
