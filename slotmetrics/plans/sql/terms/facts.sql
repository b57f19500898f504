-- Every stored fact, typed.
(SELECT *, {{typed_columns}} FROM slot_facts)
