-- The indicator extract once per quoting style, with blanks as null.
SELECT unnest(['minimal', 'all']) AS quoting, *
FROM (
    SELECT nullif(COLUMNS('_(name|code)$'), ''), if(isnan(COLUMNS('^y[0-9]{4}$')), NULL, COLUMNS('^y[0-9]{4}$'))
    FROM raw_indicators
)
