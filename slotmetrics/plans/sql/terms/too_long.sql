-- Whether a value is beyond the fact table's length limits.
length(pid) > 64 OR length(slot_name) > 255
OR greatest(length(ds), length(requests), length(rate), length(impressions), length(clicks), length(revenue)) > 32
