-- An activity's type in snake case.
translate(
    regexp_replace(regexp_replace(type, '([A-Z])([A-Z][a-z])', '\1_\2', 'g'),
                   '([a-z0-9])([A-Z])', '\1_\2', 'g'),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ-', 'abcdefghijklmnopqrstuvwxyz_')
