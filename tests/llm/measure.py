"""Held-out quality of scores."""


def held_out_figures(scores, labels, column):
    """Precision, recall and area under the ROC curve on the held-out labels."""
    rows = scores.where("held_out").join(labels, "doc_id").select("score", "predicted", column).collect()
    rows.sort(key=lambda r: r.score)
    hits = sum(r.predicted and r[column] for r in rows)
    yes = sum(r[column] for r in rows)
    below = area = 0
    for r in rows:
        below += not r[column]
        area += below if r[column] else 0
    return hits / max(sum(r.predicted for r in rows), 1), hits / max(yes, 1), area / max(yes * (len(rows) - yes), 1)
