SELECT *,
       numbers[1] AS label, numbers[2] AS f1, numbers[3] AS f2, numbers[4] AS f3,
       numbers[5] AS f4, numbers[6] AS f5, numbers[7] AS f6, numbers[8] AS f7,
       numbers[9] AS f8, numbers[10] AS f9, numbers[11] AS f10, numbers[12] AS f11,
       numbers[13] AS f12, numbers[14] AS f13, numbers[15] AS f14, numbers[16] AS f15,
       numbers[17] AS f16, numbers[18] AS f17, numbers[19] AS f18
FROM split_lines
