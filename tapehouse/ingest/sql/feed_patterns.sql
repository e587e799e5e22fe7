-- The spellings that a feed may use.
SELECT ' *[+-]?[0-9]+ *' AS whole_number,
       ' *[+-]?[0-9]+([.][0-9]*)? *' AS amount,
       ' *[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}([.][0-9]{1,6})? *' AS moment
