SELECT * FROM {{slot_lists}}
