replace(replace(replace(replace(replace(translate(lower(strip_accents($1)), 'ªºµðøđħŀłſ', 'aoμdodhlls'),
        'ß', 'ss'), 'æ', 'ae'), 'ĳ', 'ij'), 'ŉ', 'ʼn'), 'œ', 'oe')
