"""Brute-force reference implementations for validating Spark logic that cannot be expressed in SQL."""

import json
import re
from collections import defaultdict
from decimal import Decimal

_DECODER = json.JSONDecoder(parse_float=Decimal, parse_int=Decimal)
_JSON_SEPARATOR_PATTERN = re.compile(r"\s*[{,:]?\s*")


def parsed_object(text):
    try:
        value = _DECODER.decode(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def is_valid_entry(entry):
    is_valid_upsert = (
        entry["operation"] in ("INSERT", "UPDATE")
        and parsed_object(entry["new_data"]) is not None
    )
    return is_valid_upsert or entry["operation"] == "DELETE"


def find_value_spans(image):
    """Yield (name, value, start, end) for each top-level value in a JSON row image."""
    offset = _JSON_SEPARATOR_PATTERN.match(image).end()
    while image[offset] != "}":
        name, offset = _DECODER.raw_decode(image, offset)
        start = _JSON_SEPARATOR_PATTERN.match(image, offset).end()
        value, offset = _DECODER.raw_decode(image, start)
        yield name, value, start, offset
        offset = _JSON_SEPARATOR_PATTERN.match(image, offset).end()


def redact_image(image, field_names):
    if parsed_object(image) is None:
        return None
    for name, value, start, end in reversed(list(find_value_spans(image))):
        if name in field_names and value is not None:
            image = image[:start] + '"***"' + image[end:]
    return image


def field_texts(image):
    texts = {}
    for name, value, start, end in find_value_spans(image):
        if isinstance(value, Decimal):
            digits = format(value, "f") if value else "0"
            value = digits.rstrip("0").rstrip(".") if "." in digits else digits
        elif value is not None and not isinstance(value, str):
            value = "".join(re.findall(r'"(?:\\.|[^"\\])*"|\S', image[start:end]))
        texts[name] = value
    return texts


def compute_column_changes(entries):
    changes = set()
    for entry in entries:
        images = entry["old_data"], entry["new_data"]
        if entry["operation"] == "UPDATE" and None not in map(parsed_object, images):
            old, new = map(field_texts, images)
            row_key = entry["table_name"], entry["row_id"]
            changes |= {
                (
                    entry["seq"],
                    name,
                    *row_key,
                    old.get(name),
                    new.get(name),
                    entry["changed_by"],
                )
                for name in old | new
                if old.get(name) != new.get(name)
            }
    return changes


def replay_with_unique_constraint(writes):
    """Replay (seq, batch_id, row_id, is_delete, value) writes by batch; return commit outcomes and the final state."""
    batches = defaultdict(list)
    for _, batch_id, *write in sorted(set(writes)):
        batches[batch_id].append(write)
    state, outcomes = {}, []
    for batch_id, batch in batches.items():
        candidate_state = dict(state)
        for row_id, is_delete, value in batch:
            candidate_state[row_id] = value
            if is_delete:
                del candidate_state[row_id]
        committed = None not in candidate_state.values() and len(
            set(candidate_state.values())
        ) == len(candidate_state)
        state = candidate_state if committed else state
        outcomes.append((batch_id, len(batch), committed))
    return outcomes, state


def find_connected_components(edges):
    components = []
    for edge in edges:
        merged = set(edge).union(
            *(component for component in components if component & set(edge))
        )
        components = [
            component for component in components if not component & merged
        ] + [merged]
    return sorted(map(sorted, components))


def compute_roc_auc(labels, scores):
    positives = [score for label, score in zip(labels, scores) if label]
    negatives = [score for label, score in zip(labels, scores) if not label]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / len(positives) / len(negatives)
