-- Today's child counts per person.
SELECT id_number, children_count, children_univ_count FROM constituents
