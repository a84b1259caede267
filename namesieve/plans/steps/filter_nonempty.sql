SELECT strain FROM name_words WHERE strain <> ''
