-- The most days that may be requested for each diagnosis category.
SELECT max_days, unnest(string_split(codes, ' ')) AS dx_code
FROM (
    VALUES
        (3, 'J00 J02 K58'),
        (5, 'A09 B30 G43 J03 J06 J20 M54 R10'),
        (7, 'G56 J01 J11 J45 J46 L03 M50 M53 M65 M75 M77 M79 N93'),
        (10, 'J12 J15 J16 J17 J18'),
        (11, 'E11 H81'),
        (14, 'F31 F32 F33 F34 F41 F42 F43 F44 F45 F48 F51'),
        (15, 'E02 E03 E04 E05 E07 M15 M16 M17 S03 S93')
) AS listed (max_days, codes)
