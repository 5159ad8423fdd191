(/* 13 to 19 digits that pass the Luhn check. */
 len(regexp_extract_all($value, '[0-9]')) BETWEEN 13 AND 19
 AND list_sum(list_transform(
     list_reverse(regexp_extract_all($value, '[0-9]')::INTEGER[]),
     lambda digit, place: if(place % 2 = 1, digit, digit * 2 % 10 + digit // 5))) % 10 = 0)
