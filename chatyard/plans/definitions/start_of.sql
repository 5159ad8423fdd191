(/* A start is readable if it prints back as it was written. */
 CASE WHEN strftime(try_strptime(left($value, 19), '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S %p')
           = upper($value)
      THEN try_strptime(left($value, 19), '%Y-%m-%d %H:%M:%S') END)
