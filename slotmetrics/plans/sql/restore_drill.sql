SELECT id, ds, pid, if({{too_long}}, 'lost', 'same') AS finding, if({{too_long}}, 'too_long', NULL) AS reason
FROM slot_facts
