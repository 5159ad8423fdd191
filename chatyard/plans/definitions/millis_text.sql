(/* Only a time in the years 1900..9999 is written out. */
 CASE WHEN $value BETWEEN -2208988800000 AND 253402300799999
      THEN strftime(epoch_ms($value // 1000 * 1000), '%Y-%m-%d %H:%M:%S') END)
