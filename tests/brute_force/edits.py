"""Reference implementations of the jobs on the dam register's change feed."""

from copy import copy
from functools import cached_property
from types import SimpleNamespace

from tests.brute_force import plane
from tests.brute_force.areas import AreaJobs
from tests.brute_force.layers import get_ties_for_first
from tests.brute_force.tables import (
    Layer,
    fold,
    group_by_key,
    label_connected_components,
    get_week_start,
    point_shape,
    with_shape,
)

DAM_STATE_COLUMNS = ("dam_id", "dam_name", "owner_types", "hazard", "x", "y")


class EditJobs(AreaJobs):
    def nearest_water(self, points):
        """Map each point id to its nearest ``(waterbody id, distance)`` pairs within 10 km, or a single null pair."""
        pairs = group_by_key(self.pairs_within(points, 10000), lambda pair: pair[2].id)
        return {
            p.id: [
                (w.id, distance) for distance, w, _ in get_ties_for_first(pairs[p.id])
            ]
            or [(None, None)]
            for p in points
        }

    def upserts(self):
        return [edit for edit in self.edits if edit.edit_kind == "upsert"]

    @cached_property
    def dam_versions(self):
        """Return each dam's state before and after all edits, using an all-null record where it does not exist."""
        old = {dam.id: dam for dam in self.all_dams}
        new, null_dam = dict(old), SimpleNamespace(
            **dict.fromkeys(vars(self.all_dams[0]))
        )
        for edit in self.edits:
            dam = SimpleNamespace(
                **vars(old.get(edit.dam_id, null_dam))
                | {name: vars(edit)[name] for name in DAM_STATE_COLUMNS}
            )
            new[edit.dam_id] = (
                with_shape(dam, dam.dam_id, point_shape(dam))
                if edit.edit_kind == "upsert"
                else null_dam
            )
        return [(old.get(dam_id, null_dam), dam) for dam_id, dam in new.items()]

    def with_dams(self, dams):
        clone = copy(self)
        for name in [
            name
            for name in vars(clone)
            if isinstance(getattr(type(self), name, None), cached_property)
        ]:
            delattr(clone, name)
        clone.dams = Layer(dams)
        return clone

    def clean_dam_register(self):
        dams = sorted(
            (copy(dam) for _, dam in self.dam_versions if dam.id is not None),
            key=lambda dam: dam.id,
        )
        for dam in dams:
            dam.source = "mapped"
            if not dam.shape or dam.x == dam.y == 0:
                dam.x, dam.y, dam.source = dam.longitude, dam.latitude, "typed"
                if not self.counties.meeting(point_shape(dam)):
                    dam.x, dam.y, dam.source = None, None, "none"
            with_shape(dam, dam.id, point_shape(dam))
        duplicate_pairs = [
            pair[:2] for pair in self.with_dams(dams).duplicate_dam_pairs()
        ]
        canonical_ids = label_connected_components(
            [dam.id for dam in dams], duplicate_pairs
        )
        for canonical_id, members in group_by_key(
            dams, lambda dam: canonical_ids[dam.id]
        ).items():
            columns = zip(
                *(
                    (dam.federal_id, dam.dam_name, dam.owner_types, dam.hazard)
                    for dam in members
                )
            )
            preferred = min(members, key=lambda dam: dam.source != "mapped")
            county = next(
                ((c.id, c.geoid) for c in self.counties.meeting(preferred.shape)),
                (None, None),
            )
            merged = (next(filter(fold, column), None) for column in columns)
            yield canonical_id, [
                dam.id for dam in members
            ], *merged, preferred.x, preferred.y, preferred.source, *county

    def link_run_refresh(self):
        versions = self.dam_versions
        changed = [
            pair
            for pair in versions
            if len(
                {repr([vars(dam)[name] for name in DAM_STATE_COLUMNS]) for dam in pair}
            )
            > 1
        ]
        after = self.with_dams(dam for _, dam in versions)
        pairs = [
            group_by_key(model.nearest_dam_inner(), lambda row: row[0])
            for model in (self, after)
        ]
        for (
            aoi_id,
            ok,
            _,
            _,
            _,
            dam_count,
            _,
            *row_counts,
        ) in after.link_run_from_layers():
            box = ok and self.areas[aoi_id].box
            changed_count = sum(
                any(
                    box and dam.box and plane.boxes_overlap(dam.box, box)
                    for dam in pair
                )
                for pair in changed
            )
            old, new = ({row[1:3] for row in by_aoi[aoi_id]} for by_aoi in pairs)
            yield aoi_id, ok, changed_count, dam_count, *row_counts, len(
                new - old
            ), len(old - new)

    def incremental_relink(self):
        latest = {edit.dam_id: edit for edit in self.edits}
        before = self.nearest_water(self.dams)
        after = self.nearest_water(list(latest.values()))
        yield from (
            (dam_id, *link, "same")
            for dam_id, links in before.items()
            if dam_id not in latest
            for link in links
        )
        for dam_id, edit in latest.items():
            if edit.edit_kind == "upsert" and edit.shape:
                change_type = (
                    "new"
                    if dam_id not in before
                    else (
                        "same"
                        if dict(before[dam_id]).keys() == dict(after[edit.id]).keys()
                        else "changed"
                    )
                )
                yield from ((dam_id, *link, change_type) for link in after[edit.id])

    def dam_version_history(self):
        for dam_id, edits in group_by_key(self.edits, lambda edit: edit.dam_id).items():
            versions, previous_state = [], None
            for edit in edits:
                state = (
                    repr((edit.dam_name, edit.owner_types, edit.hazard, edit.x, edit.y))
                    if edit.edit_kind == "upsert"
                    else None
                )
                if state != previous_state and previous_state:
                    versions[-1][4] = edit.edited_at
                if state != previous_state and state:
                    county_id = min(
                        (c.id for c in self.counties.meeting(edit.shape)), default=None
                    )
                    versions.append(
                        [
                            dam_id,
                            len(versions) + 1,
                            edit.id,
                            edit.edited_at,
                            None,
                            edit.dam_name,
                            edit.hazard,
                            county_id,
                        ]
                    )
                previous_state = state
            yield from versions

    def stream_dam_edit_links(self):
        nearest = self.nearest_water(self.upserts())
        for edit in self.upserts():
            for c in self.counties.meeting(edit.shape) or [None]:
                yield from (
                    (edit.id, c and c.id, w, edit.dam_id, c and c.geoid, distance)
                    for w, distance in nearest[edit.id]
                )

    def stream_stale_areas(self):
        upserts = Layer(self.upserts())
        for area in self.areas.values():
            later_edits = [
                edit
                for edit in upserts.meeting(area.shape)
                if edit.edited_at > area.request.requested_at
            ]
            for week, edits in group_by_key(
                later_edits, lambda edit: get_week_start(edit.edited_at)
            ).items():
                yield (
                    area.id,
                    week,
                    len(edits),
                    len({edit.dam_id for edit in edits}),
                    max(edit.edited_at for edit in edits),
                )
